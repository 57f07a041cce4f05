"""Personal data in texts: patterns, and terms that give a person away.

Patterns find e-mail and IP addresses, card and phone numbers. Around them, the
corpus tells which terms reveal a protected value: if nearly all texts with a
term hold one value beside it, the term discloses that value about as well as
the value itself, wherever it stands. The measure is pointwise mutual information
against the value's information content. Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.tables import read_table, stored

KINDS = ("email", "ip", "card", "phone", "term")
# A run of characters is tried from its start, or from where the last match in
# it ended, and never given back: the same matches, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without these have no match.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
TERM = r"\p{L}{3,}+"
# Code points on each side of a value in which terms that may disclose it are
# looked for.
CONTEXT = 60
# Items of an array that are put together at once.
BLOCK = 256


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (
            F.length(F.ltrim(part, F.lit("0"))) <= 3)
            & (F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that Spark computes once, however often it stands there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_blocks(values: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK`` items. Spark copies an array for
    each item appended to it, so long ones are built from blocks."""
    return _once(values, lambda v: F.transform(
        F.filter(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda b: b * BLOCK < F.size(v)),
        lambda b: F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))


def _running(numbers: Column, start: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, all before it and ``start`` combined."""
    def scan(values: Column, first: Column, total: Callable[[Column], Column]) -> Column:
        state = F.struct(first.alias("at"), F.array().cast("array<int>").alias("done"))
        return F.aggregate(values, state, lambda s, v: F.struct(
            combine(s["at"], total(v)).alias("at"), F.array_append(s["done"], s["at"]).alias("done")),
            lambda s: s["done"])

    blocks = F.transform(_in_blocks(numbers), lambda block: F.struct(
        block.alias("items"), F.aggregate(block, F.lit(0), combine).alias("total")))
    return _once(blocks, lambda b: F.flatten(F.zip_with(
        b, scan(b, start, lambda block: block["total"]),
        lambda block, before: scan(block["items"], before, lambda v: v))))


def _matches(text: Column, pattern: str | Column) -> Column:
    """Each match of a pattern with its place in code points and the text up to
    the match before and after it: array of (start, end, value, before, after)."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.split(text, pattern, -1).alias("between"))

    def placed(p: Column) -> Column:
        others = F.greatest(F.size(p["between"]) - 1, F.lit(0))
        matches = F.arrays_zip(p["found"].alias("value"), F.slice(p["between"], F.lit(1), others).alias("before"),
                               F.slice(p["between"], F.lit(2), others).alias("after"))
        lengths = F.transform(matches, lambda m: F.length(m["value"]) + F.length(m["after"]))
        starts = _running(lengths, F.length(F.element_at(p["between"], 1)), lambda x, y: x + y)
        return F.zip_with(matches, starts, lambda m, start: F.struct(
            start.alias("start"), (start + F.length(m["value"])).alias("end"), m["value"].alias("value"),
            F.right(m["before"], F.lit(CONTEXT)).alias("before"), F.left(m["after"], F.lit(CONTEXT)).alias("after")))

    return _once(parts, placed)


def _values_of(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _is_valid(kind, m["value"]))
    return F.when(text.rlike(HINTS[kind]), F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
        m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after"))))


def find_values(text: Column) -> Column:
    """All valid values of a text: array of (start, kind, end, value, before,
    after), in order of start, then of kind as listed in :data:`KINDS`."""
    found = F.filter(F.array(*[_values_of(text, kind) for kind in PATTERNS]), lambda spans: spans.isNotNull())
    return F.array_sort(F.flatten(found))


def _terms(text: Column) -> Column:
    """The different terms of a text, in small letters."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _whole_words(side: Column, cut: str) -> Column:
    """The text beside a value without the word that the edge of the context cuts."""
    return F.when(F.length(side) == CONTEXT, F.regexp_replace(side, cut, "")).otherwise(side)


def disclosing_terms(found: DataFrame, documents: DataFrame, text_col: str, threshold: float,
                     min_contexts: int) -> DataFrame:
    """(term): terms, in small letters, that disclose a value beside them.

    A term discloses a value if PMI(term, value) >= threshold * IC(value), by
    counts of documents. At least ``min_contexts`` different surroundings must
    show both together, so copies of one text are no evidence."""
    value = F.col("m")
    mentions = (found.where("size(found) > 0").select("row_key", F.explode("found").alias("m"))
                .select("row_key", F.concat_ws(":", value["kind"], F.lower(value["value"])).alias("entity"),
                        F.xxhash64(value["before"], value["after"]).alias("context"),
                        F.explode(_terms(F.concat_ws(" ", _whole_words(value["before"], r"^\p{L}+"),
                                                     _whole_words(value["after"], r"\p{L}+\z")))).alias("term")))
    mentions = stored(mentions, "terms-beside-values")
    # One row for each document and pair first, so that a very frequent value
    # is summed up before it is brought together.
    together = (mentions.groupBy("entity", "term", "context").agg(F.count_distinct("row_key").alias("n"))
                .groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("contexts"))
                .where(F.col("contexts") >= min_contexts))
    together = stored(together, "terms-with-values")
    if together.isEmpty():
        return mentions.sparkSession.createDataFrame([], "term string")
    per_value = (found.where("size(found) > 0").select("row_key", F.explode("found").alias("m"))
                 .select(F.concat_ws(":", value["kind"], F.lower(value["value"])).alias("entity"), "row_key")
                 .groupBy("entity").agg(F.count_distinct("row_key").alias("n_value")))
    per_term = (documents.select(F.explode(_terms(F.col(text_col))).alias("term"))
                .groupBy("term").agg(F.count("*").alias("n_term")))
    total = float(max(2, found.count()))
    information = F.log(total / F.col("n_value"))
    mutual = F.log(total * F.least("n_both", "n_term", "n_value") / (F.col("n_term") * F.col("n_value")))
    return stored(together.join(per_value, "entity").join(per_term, "term")
                  .where((information > 0) & (mutual >= threshold * information)).select("term").distinct(),
                  "disclosing-terms")


def places_of_terms(terms: DataFrame, documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(term_key, terms): spans of all places where one of the terms stands, for
    each text that has any."""
    texts = documents.select(row_key(id_col, text_col).alias("term_key"), F.col(text_col).alias("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    # The words as each text writes them, so that a pattern of them finds their places.
    written = stored(texts.select("term_key", F.explode(words).alias("word"))
                     .join(terms, F.lower("word") == F.col("term"))
                     .groupBy("term_key").agg(F.collect_set("word").alias("words")), "terms-in-texts")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    return (texts.join(written, "term_key").dropDuplicates(["term_key"])
            .select("term_key", F.transform(_matches(F.col("text"), pattern), lambda m: F.struct(
                m["start"].alias("start"), m["end"].alias("end"))).alias("terms")))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.9, min_contexts: int = 3) -> DataFrame:
    """(row_key, id, spans) per document: spans is an array of (start, kind, end,
    value) in code points, end exclusive, by start and kind; kinds are numbers
    of :data:`KINDS`. A term that discloses a value counts wherever it stands, also
    in texts without the value.

    A null text is empty and has none. ``row_key`` depends on id and text, so
    rows that are equal in both have equal keys and spans."""
    key = row_key(id_col, text_col)
    found = stored(documents.select(key.alias("row_key"), F.col(id_col).alias("id"), find_values(
        F.coalesce(F.col(text_col), F.lit(""))).alias("found")), "personal-data")
    terms = places_of_terms(disclosing_terms(found, documents, text_col, threshold, min_contexts),
                            documents, id_col, text_col)
    values = F.transform("found", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"),
                                                     m["end"].alias("end")))
    added = F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(
        t["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), t["end"].alias("end")))
    return (found.join(terms, F.col("row_key") == F.col("term_key"), "left")
            .select("row_key", "id", F.array_sort(F.concat(values, added)).alias("spans")))


def row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind; null without spans."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    ends = F.transform(spans, lambda s: s["end"])
    # ``at`` is where the text goes on after all spans before.
    placed = F.zip_with(spans, _running(ends, F.lit(0), lambda x, y: F.greatest(x, y)), lambda s, at: F.struct(
        at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))

    def write(block: Column) -> Column:
        # Finding a place counts code points from the start, so each block has its own text.
        first = F.element_at(block, 1)["at"]
        part = F.substring(text, first + 1, F.greatest(F.element_at(block, -1)["start"] - first, F.lit(0)))
        return _once(part, lambda own: F.array_join(F.transform(block, lambda s: F.when(
            s["start"] >= s["at"], F.concat(F.substring(own, s["at"] - first + 1, s["start"] - s["at"]),
                                            F.element_at(names, s["kind"] + 1))).otherwise("")), ""))

    rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
    return F.concat(F.array_join(F.transform(_in_blocks(placed), write), ""), rest)


def redact_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """All rows and columns, with personal data in the text replaced.

    A pattern's match becomes its kind, as in ``<email>``; a disclosing term
    becomes ``<term>``. Of spans that overlap, the first one names the whole. A
    text without any is left as it is, also if it is null."""
    spans = (find_personal_data(documents, id_col, text_col, **options).where("size(spans) > 0")
             .groupBy(F.col("row_key").alias("key of spans")).agg(F.first("spans").alias("found spans")))
    text = F.col(text_col)
    redacted = _redacted(text, F.col("found spans"))
    key = F.col("key of row")
    return (documents.withColumn("key of row", row_key(id_col, text_col))
            .join(spans, key == F.col("key of spans"), "left")
            .select(*[F.coalesce(redacted, text).alias(c) if c == text_col else documents[c]
                      for c in documents.columns]))


def personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in every document: how many values of each kind, a digest of
    their places, and the places of all spans with those of disclosing terms."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < KINDS.index("term"))
    kinds = F.transform(spans, lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
             for k, kind in enumerate(KINDS[:4])]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), *count, F.sha2(_written(base), 256).alias("base_sha256"),
        _written(spans).alias("spans"))
