"""Recurring lines, found as a log parser finds message templates.

Lines go down a tree of fixed depth: by their number of words, then by their first words, with
words that hold a digit taken as variable. Lines that end in the same leaf are compared word by word:
a word that few documents have at its place is a variable field. What remains is the line's
template, if enough of it is constant; otherwise the line stands for itself. Lines that are frequent
as they are stand for themselves and are also cases of the templates found in their leaf. A template of
several documents is boilerplate and is dropped from all of them but the first. So is a long line
that two documents have word for word, which does not happen by chance.

Counts are taken over documents (rows with the same id are one document, null ids together).
Lines of fewer words than the tree is deep are only compared as a whole. Empty lines are always kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import free_name, staged

LEAST_DOCUMENTS = 5
LEADING_WORDS = 3
LONG_LINE = 10
LEAST_CONSTANT = 0.6
VARIABLE = "<*>"


def single_spaced(text: Column) -> Column:
    """A line, or a text line by line, with one space for each run of white space."""
    return F.regexp_replace(text, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")


def masked(line: Column) -> Column:
    """A single-spaced line with its words that hold digits as variables."""
    return F.when(F.regexp_like(line, F.lit(r"\d")), F.regexp_replace(line, r"[^\s\d]*+\d\S*+", VARIABLE)).otherwise(line)


def exact_key(line: Column) -> Column:
    """Stands for a single-spaced line word for word, apart from the keys of masked lines."""
    return F.xxhash64(line, F.lit("exact"))


def line_key(line: Column) -> Column:
    """Stands for a single-spaced line with its variables masked; short lines are not masked."""
    return F.xxhash64(F.when(F.substring_index(line, " ", LEADING_WORDS) == line, line).otherwise(masked(line)))


def parsed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc, words (text), leaf (null for short lines), line, exact (null unless long) of every line that is not empty."""
    lines = docs.select(F.col(id_col).alias("doc"), F.explode(F.split(single_spaced(F.col(text_col)), "\n")).alias("line"))
    leading = F.substring_index("words", " ", LEADING_WORDS)
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    short = F.substring_index("line", " ", LEADING_WORDS) == F.col("line")
    exact = F.when(F.substring_index("line", " ", LONG_LINE - 1) != F.col("line"), exact_key(F.col("line")))
    return (
        lines.select("doc", F.trim("line").alias("line"))
        .where("line != ''")
        .select("doc", F.when(short, F.col("line")).otherwise(masked(F.col("line"))).alias("words"), short.alias("short"), exact.alias("exact"))
        .select("doc", "words", F.when(~F.col("short"), F.xxhash64(spaces, leading)).alias("leaf"), F.xxhash64("words").alias("line"), "exact")
    )


def line_templates(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, least_documents: int) -> DataFrame:
    """doc, line, template, exact, known: each document's distinct lines and what they are a case of, or (exact) word for word.

    A frequent line that is also a case of other templates has rows for these in its first
    document only, with the number of its documents in ``known`` (0 elsewhere).
    """
    parsed = parsed_lines(docs, id_col, text_col)
    keys = staged(spark, parsed.select("doc", "leaf", "line", "exact").distinct(), "line-keys")
    seen = keys.select("doc", "leaf", "line").distinct()
    lines = seen.where("leaf is not null").groupBy("leaf", "line").agg(F.count("*").alias("n"), F.min("doc").alias("one"))
    leaves = lines.groupBy("leaf").agg(F.sum("n").alias("in_leaf")).where(F.col("in_leaf") >= least_documents)
    # Only full leaves with a line that does not recur as it is can hold a template to find.
    rare = lines.where(F.col("n") < least_documents).select("leaf").distinct()
    compared = lines.join(leaves, "leaf").join(rare, "leaf", "left_semi").select(F.col("line").alias("key"), "n", "one")
    # The text comes from one document, so that a very common line is not gathered in one place.
    texts = (
        parsed.select("doc", "leaf", "line", "words")
        .join(compared, (F.col("line") == F.col("key")) & F.col("doc").eqNullSafe(F.col("one")))
        .groupBy("leaf", "line", "n", "one").agg(F.first("words").alias("words"))
    )
    words = staged(
        spark,
        texts.select("leaf", "line", "n", "one", F.posexplode(F.split("words", " ")).alias("place", "word"))
        .withColumn("word", F.xxhash64("word")),
        "line-words",
    )
    common = words.groupBy("leaf", "place", "word").agg(F.sum("n").alias("documents")).where(
        F.col("documents") >= least_documents
    )
    # Variable fields drop out of the join; the template is what is left, with its places.
    constant = F.xxhash64("place", "word") % F.lit(2**40)
    general = staged(
        spark,
        words.join(common, ["leaf", "place", "word"]).groupBy("leaf", "line")
        .agg(F.count("*").alias("constant"), F.sum(constant).alias("constants"), F.sort_array(F.collect_set("place")).alias("places"))
        .join(words.groupBy("leaf", "line").agg(F.count("*").alias("size"), F.first("n").alias("n")), ["leaf", "line"])
        .where((F.col("n") < least_documents) & (F.col("constant") >= LEAST_CONSTANT * F.col("size")))
        .select("leaf", "line", "places", F.xxhash64("leaf", "constants").alias("general")),
        "line-general",
    )
    # A frequent line is a case of a template if it has the same words at the template's places.
    # Its other documents lose it anyway, so only the first one is carried along.
    frequent = words.where(F.col("n") >= least_documents).groupBy("leaf", "line", "n", "one").agg(
        F.map_from_entries(F.collect_list(F.struct("place", constant))).alias("constants")
    )
    total = F.aggregate("places", F.lit(0).cast("long"), lambda all_, place: all_ + F.element_at("constants", place))
    cases = (
        frequent.join(general.select("leaf", "places").distinct(), "leaf")
        .select(F.col("one").alias("doc"), "line", F.xxhash64("leaf", total).alias("general"), F.col("n").alias("known")).distinct()
        .join(general.select("general").distinct(), "general", "left_semi")
    )
    own = seen.join(general.select("line", "general"), "line", "left").select("doc", "line", F.coalesce("general", "line").alias("template"))
    exact = keys.where("exact is not null").select("doc", F.col("exact").alias("line"), F.col("exact").alias("template")).distinct()
    rows = own.withColumn("exact", F.lit(False)).unionByName(exact.withColumn("exact", F.lit(True))).withColumn("known", F.lit(0).cast("long"))
    return rows.unionByName(cases.select("doc", "line", F.col("general").alias("template"), F.lit(False).alias("exact"), "known"))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
) -> tuple[DataFrame, str, str]:
    """``docs`` with the text without its dropped lines, and columns for the number of lines
    before and dropped, whose names are returned too. A null text stays null, with no lines."""
    found = staged(spark, line_templates(spark, docs, id_col, text_col, least_documents), "line-templates")
    recurring = (
        found.groupBy("template").agg(
            F.greatest(F.count_distinct("doc") + F.max(F.col("doc").isNull().cast("int")), F.max("known")).alias("n"), F.min("doc").alias("first"),
            F.bool_and("exact").alias("exact"),
        )
        .where((F.col("n") >= least_documents) | F.col("exact") & (F.col("n") >= 2)).drop("exact")
    )
    dropped_name, lines_name, count_name = (free_name(docs, n) for n in ("dropped", "n_lines", "n_dropped"))
    dropped = (
        found.join(recurring, "template").where(~F.col("doc").eqNullSafe(F.col("first")))
        .groupBy("doc").agg(F.collect_set("line").alias(dropped_name)).withColumnRenamed("doc", free_name(docs, "doc"))
    )
    joined = docs.join(dropped, F.col(id_col).eqNullSafe(F.col(dropped.columns[0])), "left")
    # Each in a column of its own, so that no line is prepared or looked up twice.
    plain_name, kept_name = free_name(joined, "plain"), free_name(joined, "kept")
    lines, plain, kept = F.split(F.col(text_col), "\n"), F.col(plain_name), F.col(kept_name)
    some = F.col(dropped_name).isNotNull()
    keys = F.transform(F.split(single_spaced(F.col(text_col)), "\n"), F.trim)

    def stays(line: Column, place: Column) -> Column:
        own = F.get(plain, place)
        return ~F.array_contains(dropped_name, line_key(own)) & ~F.array_contains(dropped_name, exact_key(own))

    prepared = joined.withColumn(plain_name, F.when(some, keys)).withColumn(kept_name, F.when(some, F.filter(lines, stays)))
    text = F.when(some, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    n_lines = F.coalesce(F.when(F.col(text_col).isNotNull(), F.size(lines)), F.lit(0))
    out = prepared.select(
        *columns, n_lines.alias(lines_name), F.when(some & F.col(text_col).isNotNull(), F.size(lines) - F.size(kept)).otherwise(0).alias(count_name)
    )
    return out, lines_name, count_name


def recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without recurring lines: how many it had, how many went, and the text left."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(spark, docs)[0]
