"""The warehouse: the partitioned fact table, the marts and the audit, under one folder.

The fact table is Parquet, partitioned by day on order_date; inside each write
the rows are sorted by the cluster columns (category, store_id), so Parquet
row-group statistics let a category filter skip data. Spark refuses
``partitionBy`` together with ``clusterBy``, so the cluster columns are recorded
as a table property and checked before every load.

The Spark catalog may end with the application, the warehouse does not. A small
Parquet log beside the tables records where each table, and each replaced day of
one, has its files. Opening the same folder again reads the log, discovers the
partitions and enters the tables in the catalog.

Nothing is overwritten. A new version of the marts, or of some days of the fact
table, goes to a folder of its own, and one line in the log makes it the current
one. So a job that stops midway changes nothing, and a result that was obtained
before a refresh can still be read after it. Old versions stay until the
warehouse's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from salesmart.operators import marts as mart_ops
from salesmart.operators.conform import conform
from salesmart.schemas import (
    CLUSTER_COLUMNS,
    FACT,
    FACT_COLUMNS,
    LOAD_AUDIT,
    MARTS,
    PARTITION_COLUMN,
)
from salesmart.session import work_dir

log = logging.getLogger("salesmart")

CLUSTER_PROPERTY = "salesmart.cluster_columns"
FACT_TABLE = "order_fact"
AUDIT_TABLE = "load_audit"
RUNS_TABLE = "pipeline_runs"

# One line per table (``folder`` is null once it is dropped), per replaced day of a
# partitioned table, and per mart and version. The last line of a table and day counts.
LOG = T.StructType(
    [
        T.StructField("entry", T.LongType()),
        T.StructField("table", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("folder", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("partitioned_by", T.StringType()),
        T.StructField("clustered_by", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        # Marts only: which rows of the folder are this version, if it holds several.
        T.StructField("step", T.IntegerType()),
    ]
)

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class LayoutError(RuntimeError):
    """The target table is missing or not laid out as the loader requires."""


class Warehouse:
    """A catalog database whose tables live under one shared folder.

    Tables that an earlier application left in the folder are found again.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        # By default every daily folder is listed by a task of its own, which takes longer than the listing.
        spark.conf.set(LISTING_TASKS, min(32, int(spark.conf.get(LISTING_TASKS))))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}'")
        self._entries = 0
        self._reopen()

    @classmethod
    def for_label(cls, spark: SparkSession, label: str) -> "Warehouse":
        """The warehouse tied to ``label`` (for example a data folder) under the work folder.

        Within one application the same label always maps to the same database
        and folder, so a rerun or a restart after a crash finds the tables the
        last run left. Another application gets a folder of its own; to go on with
        a warehouse later, name its database and folder yourself.
        """
        app = spark.sparkContext.applicationId
        digest = hashlib.sha1(f"{app}/{label}".encode()).hexdigest()[:12]
        return cls(spark, f"salesmart_{digest}", f"{work_dir(spark)}/warehouse-{digest}")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        """A table by name; fact tables come back in the declared column order
        (Spark lists a partition column last)."""
        df = self.spark.table(self.name(table))
        if set(FACT_COLUMNS) <= set(df.columns):
            return df.select(FACT_COLUMNS)
        return df

    # stored tables --------------------------------------------------------

    def log(self) -> DataFrame:
        """Every line of the warehouse's log."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/_log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _record(self, lines: list[dict]) -> None:
        """Append lines to the log in one file, so that they count together or not at all."""
        self._entries += 1
        rows = [[{"entry": self._entries, **line}.get(f.name) for f in LOG.fields] for line in lines]
        self._entries = max([self._entries, *[row[0] for row in rows]])
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def _reopen(self) -> None:
        """Enter the stored tables in the catalog. The log has a few lines per table and refresh."""
        lines = sorted(self.log().collect(), key=lambda line: line.entry)
        self._entries = max((line.entry for line in lines), default=0)
        tables = {line.table: line for line in lines if line.day is None}
        days = {(line.table, line.day): line.folder for line in lines if line.day is not None}
        for table, line in tables.items():
            if self.exists(table) or line.folder is None:
                continue
            self._enter(line.asDict())
            if line.partitioned_by:
                self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")
                self._move_days(table, {day: folder for (t, day), folder in days.items() if t == table})

    def _enter(self, line: dict) -> None:
        partitioned = f"PARTITIONED BY ({line['partitioned_by']})" if line.get("partitioned_by") else ""
        clustered = f"TBLPROPERTIES ('{CLUSTER_PROPERTY}' = '{line['clustered_by']}')" if line.get("clustered_by") else ""
        self.spark.sql(
            f"CREATE TABLE {self.name(line['table'])} ({line['columns']}) USING parquet "
            f"{partitioned} LOCATION '{self.root}/{line['folder']}' {clustered}"
        )

    def _create(self, table: str, schema: T.StructType, partition: str | None = None, cluster: list[str] = []) -> None:
        self._record([self._entered(table, schema, partition, cluster)])

    def _entered(self, table: str, schema: T.StructType, partition: str | None = None, cluster: list[str] = []) -> dict:
        """Enter a new table in the catalog; returns its line for the log."""
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        line = {
            "table": table, "folder": table, "columns": columns, "partitioned_by": partition,
            "clustered_by": ",".join(cluster) or None,
        }
        self._enter(line)
        return line

    def append(self, table: str, rows: DataFrame) -> None:
        """Append to a table, which is created from the rows' columns if it is missing."""
        if not self.exists(table):
            self._create(table, rows.schema)
        rows.write.mode("append").format("parquet").saveAsTable(self.name(table))

    def _move_days(self, table: str, folders: dict[dt.date, str]) -> None:
        """Point the catalog's partitions at their current folders."""
        known = {r[0].split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()}

        def move(day: dt.date) -> None:
            partition = f"PARTITION ({PARTITION_COLUMN} = DATE'{day}')"
            change = f"{partition} SET LOCATION" if str(day) in known else f"ADD {partition} LOCATION"
            self.spark.sql(f"ALTER TABLE {self.name(table)} {change} '{self.root}/{folders[day]}'")

        # One statement per day, each of which mostly waits for the catalog.
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(move, folders))

    # fact table ----------------------------------------------------------

    def create_fact_table(self, table: str = FACT_TABLE) -> None:
        """Create the empty partitioned fact table if it is missing."""
        if not self.exists(table):
            self._create(table, FACT, PARTITION_COLUMN, CLUSTER_COLUMNS)

    def replace_days(
        self, rows: DataFrame, days: list[dt.date], table: str = FACT_TABLE, arranged: bool = False
    ) -> None:
        """Make ``rows`` the whole content of the given days; all other days keep their files.

        The rows are written to a folder of their own first. The days change over together,
        with the line in the log. ``arranged`` rows are written in the partitions and order
        they come in.
        """
        if not days:
            return
        folder = f"{table}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        rows = conform(rows, FACT, table)
        (rows if arranged else self._clustered(rows)).write.partitionBy(PARTITION_COLUMN).parquet(path)
        written = self.spark.read.schema(FACT).parquet(path).select(PARTITION_COLUMN).distinct().collect()
        filled = {r[0] for r in written}
        if not filled <= set(days):
            raise ValueError(f"rows of other days than those to be replaced: {sorted(filled - set(days))[:5]}")
        # A day without rows gets a folder too: later appends must not meet its old files.
        folders = {day: f"{folder}/{PARTITION_COLUMN}={day}" for day in days}
        self._record([{"table": table, "day": day, "folder": f} for day, f in folders.items()])
        self._move_days(table, folders)
        self.spark.catalog.refreshTable(self.name(table))

    def migrate_flat_fact(self, source: DataFrame, table: str = FACT_TABLE) -> dict:
        """Copy a flat fact table into a new daily-partitioned, clustered table.

        An existing target is left untouched. Rows are range-partitioned on
        (order_date, category, store_id, order_id): tasks stay balanced even when one day
        is huge, and each output file covers a sorted run of the cluster columns.
        Returns the rows copied (0 when the target already existed) and the layout.
        """
        if self.exists(table):
            result = {"table": self.name(table), "rows_copied": 0, "created": False, **self.layout(table)}
            log.info("migration target %s exists; left untouched", self.name(table))
            return result
        self.create_fact_table(table)
        try:
            rows = self._write_fact(source, table)
        except Exception:
            # Made just above: left in place, it would pass for a finished migration.
            self.spark.sql(f"DROP TABLE {self.name(table)}")
            self._record([{"table": table}])
            raise
        result = {"table": self.name(table), "rows_copied": rows, "created": True, **self.layout(table)}
        log.info(
            "copied %d rows into %s, partitioned by %s, clustered by %s",
            rows, self.name(table), result["partition_columns"], result["cluster_columns"],
        )
        return result

    def _write_fact(self, rows: DataFrame, table: str) -> int:
        """Write conformed rows into the new table and return how many it holds.

        A null in a required column aborts the write job, which commits no file.
        The count afterwards reads only Parquet footers.
        """
        self._write_clustered(conform(rows, FACT, table), table)
        return self.table(table).count()

    def append_fact(self, rows: DataFrame, table: str = FACT_TABLE, arranged: bool = False) -> None:
        """Append conformed rows to the fact table, laid out like the migration.

        ``arranged`` rows already lie together by day and cluster columns. They are sorted
        within their tasks, not shuffled.
        """
        self._write_clustered(conform(rows, FACT, table), table, arranged)

    def _write_clustered(self, rows: DataFrame, table: str, arranged: bool = False) -> None:
        """Append rows partitioned by day and sorted by the cluster columns.

        Range partitioning on (order_date, category, store_id, order_id) gives each
        task a sorted slice, so even one busy day of one store and category is split
        across tasks. The task count is given explicitly: adaptive coalescing
        would otherwise merge a small write into a single task that creates
        every daily file one by one.
        """
        writer = self._clustered(rows, arranged).write.mode("append").format("parquet").partitionBy(PARTITION_COLUMN)
        writer.saveAsTable(self.name(table))

    def _clustered(self, rows: DataFrame, arranged: bool = False) -> DataFrame:
        if not arranged:
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(tasks, PARTITION_COLUMN, *CLUSTER_COLUMNS, "order_id")
        return rows.sortWithinPartitions(PARTITION_COLUMN, *CLUSTER_COLUMNS).select(FACT_COLUMNS)

    def layout(self, table: str = FACT_TABLE) -> dict:
        cols = self.spark.catalog.listColumns(self.name(table))
        props = {
            r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        }
        cluster = props.get(CLUSTER_PROPERTY, "")
        return {
            "partition_columns": [c.name for c in cols if c.isPartition],
            "partition_types": [c.dataType for c in cols if c.isPartition],
            "cluster_columns": [c for c in cluster.split(",") if c],
        }

    def check_layout(self, table: str = FACT_TABLE) -> dict:
        """Fail unless the table exists, is partitioned on exactly order_date (a date)
        and records exactly the ordered cluster columns category, store_id."""
        if not self.exists(table):
            raise LayoutError(f"table {self.name(table)} does not exist")
        layout = self.layout(table)
        if layout["partition_columns"] != [PARTITION_COLUMN] or layout["partition_types"] != ["date"]:
            raise LayoutError(f"{self.name(table)} is partitioned by {layout['partition_columns']}, not daily by order_date")
        if layout["cluster_columns"] != CLUSTER_COLUMNS:
            raise LayoutError(f"{self.name(table)} is clustered by {layout['cluster_columns']}, not {CLUSTER_COLUMNS}")
        return layout

    def layout_audit(self, table: str = FACT_TABLE) -> tuple[DataFrame, int]:
        """Rows and data files per daily partition, after the layout check, plus total rows."""
        self.check_layout(table)
        df = self.table(table)
        per_day = df.groupBy(PARTITION_COLUMN).agg(
            F.count("*").cast("bigint").alias("row_count"),
            F.count_distinct(F.col("_metadata.file_path")).cast("bigint").alias("file_count"),
        )
        total = df.count()
        log.info("%s holds %d rows", self.name(table), total)
        return per_day, total

    # marts ----------------------------------------------------------------

    def create_marts(self) -> list[str]:
        """Create any missing mart table, empty, under its declared schema."""
        created = [self._entered(table, schema) for table, _key, schema in MARTS.values() if not self.exists(table)]
        if created:
            self._record(created)
        return [line["table"] for line in created]

    def publish_marts(self, marts: dict[str, DataFrame], batch_id: int | None = None) -> None:
        """Make the given marts the current version, all of them together.

        They are written by one job, each to its own part of a new folder. ``batch_id``
        says after which file's load the version was made.
        """
        version = uuid.uuid4().hex[:12]
        rows = {mart: df.withColumns({"version": F.lit(version), "step": F.lit(None).cast("int")}) for mart, df in marts.items()}
        self._publish(rows, [(version, None, batch_id)])

    def publish_mart_versions(self, history: DataFrame, batches: dict[int, int]) -> None:
        """Publish the marts as they were after each of several files, oldest first.

        ``history`` is a mart state per ``load_order`` (see ``marts.mart_history``), and
        ``batches`` names the file of each ``load_order``. One job writes all versions. The
        last has a folder of its own, as the tables point there. Those before it share one, so the
        number of files does not grow with that of the versions.
        """
        run, last = uuid.uuid4().hex[:12], max(batches)
        version = F.when(F.col("load_order") == last, f"{run}-last").otherwise(run)
        history = history.withColumns({"version": version, "step": F.col("load_order")}).checkpoint()
        rows = {mart: mart_ops.mart_from_state(history, mart, "version", "step") for mart in MARTS}
        self._publish(rows, [(run if n < last else f"{run}-last", n, batches[n]) for n in sorted(batches)])

    def _publish(self, marts: dict[str, DataFrame], versions: list[tuple[str, int | None, int | None]]) -> None:
        """Write the marts of all ``versions`` (version folder, step, batch id); the last becomes the current one."""
        self.create_marts()
        rows = None
        for mart, df in marts.items():
            table, _key, schema = MARTS[mart]
            extra = [T.StructField("version", T.StringType(), False), T.StructField("step", T.IntegerType())]
            stored = T.StructType([*schema.fields, *extra])
            one = conform(df, stored, table).withColumn("mart", F.lit(mart))
            rows = one if rows is None else rows.unionByName(one, allowMissingColumns=True)
        # Without a count given, a few small versions end in one file for each mart.
        rows = rows.coalesce(1) if len(versions) == 1 else rows.repartition("step")
        rows.write.mode("append").partitionBy("version", "mart").parquet(f"{self.root}/marts")
        lines = []
        for entry, (version, step, batch_id) in enumerate(versions, self._entries + 1):
            for mart in marts:
                table, _key, schema = MARTS[mart]
                columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
                folder = f"marts/version={version}/mart={mart}"
                lines.append(
                    {"entry": entry, "table": table, "folder": folder, "columns": columns, "batch_id": batch_id, "step": step}
                )
        self._record(lines)
        for line in lines[-len(marts):]:
            self.spark.sql(f"ALTER TABLE {self.name(line['table'])} SET LOCATION '{self.root}/{line['folder']}'")

    def replace_marts(self, fact_table: str = FACT_TABLE) -> None:
        """Rebuild all four marts from the fact table with one scan and publish them.

        An empty fact table leaves the marts as they are.
        """
        state = mart_ops.mart_state(self.table(fact_table)).persist()
        try:
            self.replace_marts_from_state(state, 0 if state.isEmpty() else 1)
        finally:
            state.unpersist()

    def replace_marts_from_state(self, state: DataFrame, fact_rows: int, batch_id: int | None = None) -> None:
        """Publish the four marts from a mart state (see ``marts.mart_state``).

        The state must describe the whole fact table, which has ``fact_rows``
        rows. An empty fact table leaves every mart's old contents in place.
        """
        if fact_rows:
            self.publish_marts({mart: mart_ops.mart_from_state(state, mart) for mart in MARTS}, batch_id)

    def write_mart(self, mart: str, rows: DataFrame) -> None:
        """Publish one mart (held to its schema); empty rows keep the current one."""
        rows = rows.persist()
        try:
            if not rows.isEmpty():
                self.publish_marts({mart: rows})
        finally:
            rows.unpersist()

    def replace_daily_dates(self, refreshed: DataFrame) -> None:
        """Replace only the given dates' rows of the daily mart, keeping all others."""
        from salesmart.plans.load_plan import replace_dates

        self.publish_marts({"daily": replace_dates(self.table(MARTS["daily"][0]), refreshed)})

    def mart_versions(self) -> DataFrame:
        """Every published mart, read from its stored files: version (from 0), batch_id, mart, row_count,
        order_count and net_sales."""
        log = self.log().where(F.col("folder").startswith("marts/version="))
        versions = log.select(
            F.dense_rank().over(Window.orderBy("entry")).alias("version"),
            "batch_id",
            F.regexp_extract("folder", "version=([^/]+)", 1).alias("_folder"),
            F.regexp_extract("folder", "mart=(.+)", 1).alias("mart"),
            F.coalesce("step", F.lit(0)).alias("_step"),
        )
        columns = "order_count bigint, net_sales decimal(38,2), step int, version string, mart string"
        stored = self.spark.read.schema(columns).parquet(f"{self.root}/marts").withColumnRenamed("version", "_folder")
        sums = stored.groupBy("_folder", "mart", F.coalesce("step", F.lit(0)).alias("_step")).agg(
            F.count("*").alias("row_count"), F.sum("order_count").alias("order_count"), F.sum("net_sales").alias("net_sales")
        )
        return versions.join(sums, ["_folder", "mart", "_step"], "left").select(
            (F.col("version") - 1).cast("int").alias("version"),
            "batch_id",
            "mart",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "order_count")],
            F.coalesce("net_sales", F.lit(0)).cast("decimal(38,2)").alias("net_sales"),
        )

    # audit -----------------------------------------------------------------

    def append_audit(self, *records: dict) -> None:
        """Append load-audit rows (one per batch run, success or failure)."""
        rows = [[record.get(f.name) for f in LOAD_AUDIT.fields] for record in records]
        self.append(AUDIT_TABLE, self.spark.createDataFrame(rows, LOAD_AUDIT).coalesce(1))

    def append_runs(self, runs: DataFrame) -> None:
        """Add the run records that the table does not have yet, one per run_id."""
        if self.exists(RUNS_TABLE):
            runs = runs.join(self.table(RUNS_TABLE).select("run_id"), "run_id", "left_anti").select(runs.columns)
        self.append(RUNS_TABLE, runs)
