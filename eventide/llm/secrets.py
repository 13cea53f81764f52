"""Credentials in texts, told apart from examples by who owns their copies.

Everything is a Spark expression. Each kind of credential has a pattern; where its matches
stand follows from the lengths of the matches and of the text between them. Over the whole
corpus, the digest of every found value is counted by distinct texts and their owners: a value
that many owners hold in texts of their own is a widely copied example, one that stays with an
owner looks live. Copies of a whole text count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import interim_tables, marked_known, read_table, written

# Kind, pattern, the group that holds the value, and the value's least length.
BASE_KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Further kinds, whose matches are reported only where they look live.
OTHER_KINDS = [
    ("bearer", r"[Bb]earer\x20+([A-Za-z0-9._~+/=-]{20,})", 1, 20),
    ("prefixed", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{16,}", 0, 20),
]
COPIED_OWNERS = 3  # a value held by so many owners is an example
HIDDEN = "[secret]"
RUN = 64  # values that are summed up one after another
BLOCK = 4096  # characters of a text that are cut out at once


def running(values: Column, start: int, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of the integers up to each one, as with a running sum.

    ``combine`` must be associative. Each run of ``RUN`` values is worked on by itself first, so a very
    long array is not copied once per value. ``values`` must be a column that is there already: an
    expression would be computed anew for each run.
    """
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(RUN)), lambda i: F.slice(values, i + 1, RUN))
    none = F.expr("CAST(array() AS array<int>)")

    def add(found: Column, value: Column) -> Column:
        return F.concat(found, F.array(combine(F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(start)), value)))

    own = F.transform(runs, lambda run: F.aggregate(run, none, add))
    ends = F.transform(own, lambda run: F.coalesce(F.try_element_at(run, F.lit(-1)), F.lit(start)))
    before = F.concat(F.array(F.lit(start)), F.aggregate(ends, none, add))
    return F.flatten(F.zip_with(own, F.slice(before, 1, F.size(own)), lambda run, b: F.transform(run, lambda value: combine(b, value))))


def matches_of(text: Column, pattern: str, group: int) -> Column:
    """Each match with the text before it and its value, and the rest of the text; null without a match."""
    regex = F.lit(pattern)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, 0).alias("match"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    return F.when(text.rlike(pattern), found)


def spans_of(matches: Column, ends: Column, kind: str, order: int, least: int) -> Column:
    """The matches of one kind as structs of start, order, end, kind and the value's digest.

    Positions count code points from 0; the end is exclusive.
    """
    def span(m: Column, end: Column) -> Column:
        return F.when(F.length(m["value"]) >= least, F.struct(
            (end - F.length(m["match"])).alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
            F.sha2(m["value"], 256).alias("value")))

    none = F.expr("CAST(array() AS array<struct<start: int, kind_order: int, end: int, kind: string, value: string>>)")
    return F.coalesce(F.array_compact(F.zip_with(matches, ends, span)), none)


def find_spans(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """One narrow row per document: its base and other spans, in order of start and kind."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(owner_col).cast("string").alias("owner"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kinds = BASE_KINDS + OTHER_KINDS
    docs = docs.select("doc_id", "owner", F.xxhash64("text").alias("text_key"),
                       *[matches_of(F.col("text"), pattern, group).alias(kind) for kind, pattern, group, _ in kinds])
    docs = docs.withColumns({f"{kind}_lengths": F.transform(kind, lambda m: F.length(m["gap"]) + F.coalesce(F.length(m["match"]), F.lit(0)))
                             for kind, *_ in kinds})
    spans = [spans_of(F.col(kind), running(F.col(f"{kind}_lengths"), 0, lambda a, b: a + b), kind, i, least)
             for i, (kind, _, _, least) in enumerate(kinds)]
    return docs.select("doc_id", "owner", "text_key", F.array_sort(F.concat(*spans)).alias("spans"))


def value_owners(found: DataFrame) -> DataFrame:
    """For each value's digest, how many different texts and owners hold it.

    A text belongs to the owner of its first document, the one with the smallest id, however
    often it was copied. Rows are reduced per value and text first, so a value that is
    everywhere reaches each later step as a few partial counts.
    """
    held = (found.select("doc_id", "owner", "text_key", F.explode("spans.value").alias("value"))
            .groupBy("value", "text_key").agg(F.min(F.struct("doc_id", "owner")).alias("first")))
    return (held.groupBy("value", F.col("first.owner").alias("owner")).agg(F.count("*").alias("texts"))
            .groupBy("value").agg(F.sum("texts").alias("texts"), F.count("*").alias("owners")))


def judged_spans(found: DataFrame) -> DataFrame:
    """``found`` with the spans whose value fewer than ``COPIED_OWNERS`` owners hold (``live``), and with
    these and all base spans (``reported``)."""
    copied = value_owners(found).where(F.col("owners") >= COPIED_OWNERS).select("value")
    # Only documents that hold a copied value need a list of their own: the places of such values.
    held = (found.where(F.size("spans") > 0).select("doc_id", "text_key", F.posexplode("spans.value").alias("place", "value"))
            .join(copied, "value", "left_semi").groupBy(F.col("doc_id").alias("held_id"), F.col("text_key").alias("held_key"))
            .agg(F.collect_set("place").alias("examples")))
    same = F.col("doc_id").eqNullSafe(F.col("held_id")) & (F.col("text_key") == F.col("held_key"))

    def without(places: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size("spans") - 1), places)
        return F.when(F.col("examples").isNull(), F.col("spans")).otherwise(F.transform(left, lambda i: F.get("spans", i)))

    others = F.filter("examples", lambda i: F.get("spans", i)["kind_order"] >= len(BASE_KINDS))
    return found.join(held, same, "left").select(
        "doc_id", "text_key", "spans", without(F.col("examples")).alias("live"), without(others).alias("reported"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One row per document with its credentials; a null or empty text has none.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds and ``base_sha256`` is the
    digest of their list. ``spans`` lists the base spans and the live ones of the other
    kinds, ``live`` those of any kind whose value is not a widely copied example. A null owner
    counts as one owner. Repeated rows give repeated results.
    """
    judged = judged_spans(written(find_spans(docs, id_col, text_col, owner_col), "secret-spans"))
    base = F.filter("spans", lambda s: s.kind_order < len(BASE_KINDS))
    return judged.select(
        "doc_id", *[count_of(kind).alias(f"n_{kind}") for kind, *_ in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("reported")).alias("spans"), listed(F.col("live")).alias("live"))


def hide_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 length_col: str = "n_chars") -> DataFrame:
    """The same rows and columns with live credentials replaced by a placeholder in the text.

    Where a column ``length_col`` exists, it follows the text. Texts without live credentials,
    null ones included, stay as they are.
    """
    with interim_tables(docs.sparkSession):
        judged = judged_spans(written(find_spans(docs, id_col, text_col, owner_col), "secret-spans"))
        live = (judged.where(F.size("live") > 0).select(F.col("doc_id").alias("live_id"), F.col("text_key").alias("live_key"),
                                                        F.col("live").alias("spans")).dropDuplicates(["live_id", "live_key"]))
        live = written(live, "live-secrets", keep=True)
    # The whole row is one column until the end, so that no column of the caller's can clash.
    rows = docs.select(F.struct("*").alias("row")).withColumn("id", F.col("row")[id_col].cast("long"))
    rows = marked_known(rows, live.select(F.col("live_id").alias("id")), "id")
    clean, rows = rows.where("NOT may_be_known").select("row"), rows.where("may_be_known").select("row")
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    same = F.col("row")[id_col].cast("long").eqNullSafe(F.col("live_id")) & (F.xxhash64(text) == F.col("live_key"))
    found = F.col("spans").isNotNull()
    rows = rows.join(live, same, "left").withColumns({
        "blocks": F.when(found, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), 0)),
        "ends": F.transform("spans", lambda s: s["end"])})
    rows = rows.withColumn("reached", F.when(found, F.concat(F.array(F.lit(0)), running(F.col("ends"), 0, F.greatest))))

    def part(start: Column, end: Column) -> Column:
        """The text between two places, cut from the blocks that hold it, as a place is found by counting."""
        first, last = F.floor(start / BLOCK).cast("int"), F.floor((end - 1) / BLOCK).cast("int")
        held = F.array_join(F.slice("blocks", first + 1, last - first + 1), "")
        return F.when(end > start, F.substring(held, start % BLOCK + 1, end - start)).otherwise("")

    pieces = F.transform("spans", lambda s, i: F.when(s["start"] >= F.get("reached", i), F.concat(
        part(F.get("reached", i), s["start"]), F.lit(HIDDEN))).otherwise(""))
    hidden = F.concat(F.array_join(pieces, ""), part(F.element_at("reached", -1), F.length(text)))
    rows = rows.select("row", F.when(found, hidden).alias("hidden"))
    row = F.col("row").withField(text_col, F.coalesce("hidden", F.col("row")[text_col]))
    if length_col in docs.columns:
        row = row.withField(length_col, F.when(F.col("hidden").isNull(), F.col("row")[length_col])
                            .otherwise(F.length("hidden").cast(docs.schema[length_col].dataType)))
    return clean.select("row.*").union(rows.select(row.alias("row")).select("row.*"))


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents, with each source as an owner."""
    return secret_spans(read_table(spark, tables_dir, "documents"))
