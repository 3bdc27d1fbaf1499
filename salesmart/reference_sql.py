"""DuckDB SQL that states what each job returns, over the tables as views.

One ``.sql`` file per job sits in the ``sql`` folder of the package that
implements the job. Shared pieces (files starting with ``_``) are spliced in
where a statement names them in braces, e.g. ``{typed_lines}``. The statements
are independent restatements used to test the Spark jobs; nothing in the jobs
runs them.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("salesmart.operators", "salesmart.plans")

# Jobs whose result another statement already states.
ALIASES = {
    "crash_recovery_load": "sales_load_job",
    "streaming_order_load": "sales_load_job",
    "streaming_batch_quality": "batch_quality_report",
    "csv_scan": "normalize_types",
}


def _files() -> dict[str, str]:
    found = {}
    for package in _FOLDERS:
        folder = resources.files(package) / "sql"
        for item in folder.iterdir():
            if item.name.endswith(".sql"):
                found[item.name[:-4]] = item.read_text()
    return found


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statements() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    files = _files()
    parts = {name[1:]: _strip_comments(text).strip() for name, text in files.items() if name.startswith("_")}
    out = {}
    for name, text in files.items():
        if name.startswith("_"):
            continue
        sql = text
        for part, body in parts.items():
            sql = sql.replace("{" + part + "}", body)
        out[name] = sql.strip()
    for alias, target in ALIASES.items():
        out.setdefault(alias, out[target])
    return out
