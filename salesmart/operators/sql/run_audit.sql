WITH {runs}
SELECT * FROM runs
