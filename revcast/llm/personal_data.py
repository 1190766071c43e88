"""Finding and masking personal data in whole texts.

Mail addresses, IP addresses, card and phone numbers have forms that patterns can tell.
Other identifiers don't, but they stand where known ones stand.  So the known ones serve
as seeds: the words around them become contexts, a context is worth the share of seeds
among the identifiers found in it, and an unknown identifier is worth what its contexts
are.  Both scores are computed in turn over the graph of contexts and identifiers; what
stands in trusted contexts is personal data too.  Values given to names such as ``token``
or ``password`` are secrets, and serve as seeds as well.

All work is done by Spark's own functions.  Positions count code points; ends are
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.io import new_run_dir

#: In the order in which spans are listed; "id" marks those found by context.
KINDS = ("email", "ip", "card", "phone", "secret", "id")

#: A match starts where a run of fitting characters does, or right behind the match before:
#: tries inside of a run can't succeed where its start failed.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Names whose values are secrets, and a value: eight characters or more with a digit, and no call or index.
_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key)"
_PATTERNS["secret"] = (
    rf"(?<={_SECRET_NAME}[\"']?\s{{0,2}}[:=]\s{{0,2}}[\"']?)(?=[\w+/=~.-]{{8}})(?=[\w+/=~.-]*?[0-9])[\w+/=~-]++(?:\.[\w+/=~-]++)*+(?![(\[])"
)
#: What may be an identifier: a word with a digit, a run of such words (with short words in capitals
#: between them, as in account numbers), or any word behind a label such as ``name:``.
_OPENS = r"(?<![^\s\"'=:#<\[])"
_DIGIT_WORD = r"[^\s\"'=:#<\[0-9]*+[0-9](?:[^\s\"'=:#<\[]*[\p{L}\p{N}])?"
_IDENTIFIER = rf"{_OPENS}(?:{_DIGIT_WORD}(?:\)? (?:[A-Z]{{2,4}} )?{_DIGIT_WORD})*+|(?<=[=:#][\"' ]{{0,2}})\p{{L}}[\p{{L}}\p{{N}}_.-]*+)"
_CONTEXT_CHARS = 80

#: Times that contexts and identifiers are scored in turn.
ROUNDS = 3
#: Different identifiers that a context must have shown before it counts, and what it must be worth.
MIN_SUPPORT = 5
MIN_CONTEXT_SCORE = 0.8
#: Worth from which an identifier is taken as personal data.
MIN_SCORE = 0.9


def _located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` in ``text`` with their place."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("found"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.coalesce(F.length(match["value"]), F.lit(0))
        found = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    located = F.aggregate(matches, start, add, lambda state: state["found"])
    return F.filter(located, lambda match: match["value"].isNotNull())


def _spans(text: Column, kind: str, possible: Column, holds) -> Column:
    found = F.filter(_located(text, _PATTERNS[kind]), lambda match: holds(match["value"]))
    spans = F.transform(found, lambda match: F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end")))
    return F.when(possible, spans).otherwise(F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))


def base_spans(text: Column) -> Column:
    """Spans (kind, start, end) of all mail and IP addresses, card and phone numbers in ``text``, by kind, then place."""
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")
    return F.concat(
        _spans(text, "email", F.contains(text, F.lit("@")), lambda value: F.lit(True)),
        _spans(text, "ip", text.rlike(r"[0-9]\.[0-9]"), lambda value: value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")),
        _spans(text, "card", text.rlike(_PATTERNS["card"]), lambda value: F.call_function("luhn_check", digits(value))),
        _spans(text, "phone", text.rlike(r"\+[0-9]"), lambda value: F.length(digits(value)).between(8, 15)),
    )


def _overlap(spans: Column, place: Column) -> Column:
    return F.exists(spans, lambda span: (span["start"] < place["end"]) & (span["end"] > place["start"]))


def _candidates(text: Column, spans: Column) -> Column:
    """Places of what may be identifiers outside of ``spans``; a run of words that reaches into one is taken word by word."""

    def cut(run: Column) -> Column:
        moved = lambda word: F.struct((run["start"] + word["start"]).alias("start"), (run["start"] + word["end"]).alias("end"), word["value"].alias("value"))
        return F.when(_overlap(spans, run), F.transform(_located(run["value"], _OPENS + _DIGIT_WORD), moved)).otherwise(F.array(run))

    return F.filter(F.flatten(F.transform(_located(text, _IDENTIFIER), cut)), lambda place: ~_overlap(spans, place))


def _with_context(text: Column, places: Column, seed: bool) -> Column:
    """Each place with what stands there and before it."""

    def read(place: Column) -> Column:
        start, end = place["start"], place["end"]
        before = F.substring(text, F.greatest(start - _CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(_CONTEXT_CHARS)))
        value = F.substring(text, start + 1, end - start)
        return F.struct(start.alias("start"), end.alias("end"), F.sha2(value, 256).alias("identifier"), F.lower(before).alias("before"), F.lit(seed).alias("seed"))

    return F.transform(places, read)


def _occurrences(located: DataFrame) -> DataFrame:
    """One row for each context of each identifier: the word before it, and the two words before it."""
    rows = located.select("key", F.explode("identifiers").alias("at")).select("key", "at.*")
    words = F.regexp_extract_all("before", F.lit(r"[^\s]+"), F.lit(0))
    last = lambda n: F.array_join(F.slice(words, F.greatest(F.size(words) - n + 1, F.lit(1)), n), " ")
    return rows.select("key", "start", "end", "identifier", "seed", F.explode(F.array_distinct(F.array(last(1), last(2)))).alias("context"))


def score_identifiers(edges: DataFrame, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Worth of each identifier, from 0 to 1, after some ``rounds`` over ``edges`` (identifier, context, seed).

    Seeds are worth 1.  A context is worth the mean of its identifiers, once it has shown
    ``MIN_SUPPORT`` of them.  An unknown identifier is worth the best of its contexts that
    reach ``MIN_CONTEXT_SCORE``.  Each round is written under ``folder``.
    """
    spark = edges.sparkSession
    scored = edges.groupBy("identifier", "context").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for turn in range(rounds):
        scored.write.mode("errorifexists").parquet(f"{folder}/scores-{turn}")
        scored = spark.read.parquet(f"{folder}/scores-{turn}")
        worth = F.when(F.count("*") >= MIN_SUPPORT, F.avg("score")).alias("worth")
        trusted = scored.groupBy("context").agg(worth).where(F.col("worth") >= MIN_CONTEXT_SCORE)
        best = scored.join(trusted, "context").groupBy("identifier").agg(F.max("worth").alias("worth"))
        scored = scored.join(best, "identifier", "left").select(
            "identifier", "context", F.when(F.col("score") == 1, 1.0).otherwise(F.coalesce("worth", F.lit(0.0))).alias("score")
        )
    return scored.groupBy("identifier").agg(F.max("score").alias("score"))


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, so that rows may share an id or have none."""
    return F.struct(docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(docs["text"]).alias("text"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data for each row of ``docs`` (doc_id, text): key, doc_id, spans, found.

    ``spans`` are those that patterns tell, ``found`` secrets and those that contexts add;
    only a secret can overlap one of ``spans``.  Null and empty texts have none.  Rows may
    share an id or have none; equal rows have equal spans.  ``key`` stands for id and text.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "personal-data")
    text = F.coalesce("text", F.lit(""))
    secrets = _spans(text, "secret", text.rlike(_SECRET_NAME), lambda value: F.lit(True))
    located = docs.select(_row_key(docs).alias("key"), text.alias("text"), base_spans(text).alias("spans"), secrets.alias("secrets"))
    seeds = F.concat("spans", "secrets")
    identifiers = F.concat(_with_context(F.col("text"), seeds, True), _with_context(F.col("text"), _candidates(F.col("text"), seeds), False))
    located = located.select("key", "spans", "secrets", F.when((F.size(seeds) > 0) | F.col("text").rlike("[0-9=:#]"), identifiers).alias("identifiers"))
    located.write.mode("errorifexists").parquet(f"{run_dir}/located")
    located = spark.read.parquet(f"{run_dir}/located")

    edges = _occurrences(located)
    good = score_identifiers(edges, run_dir).where(F.col("score") >= MIN_SCORE)
    new = edges.where("not seed").join(good, "identifier", "left_semi")
    span = F.struct(F.lit("id").alias("kind"), "start", "end")
    new = new.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("new"))
    found = F.concat("secrets", F.coalesce("new", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")))
    return located.join(new, "key", "left").select("key", "key.doc_id", "spans", found.alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def report_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the number of base spans by kind, a digest of them, and all spans as text."""
    found = find_personal_data(docs)
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(F.concat("spans", "found")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in text replaced by its kind, as in ``<EMAIL>``.

    Other columns stay, whatever their names.  Each row is masked by its own text, also where
    rows share an id or have none; null texts stay null.
    """
    extra = find_personal_data(docs).where("size(found) > 0").select("key", "found").dropDuplicates(["key"])
    rows = docs.select(F.struct("*").alias("row"), _row_key(docs).alias("key")).join(extra, "key", "left")
    text = F.col("row.text")
    by_place = F.array_sort(
        F.transform(
            F.concat(base_spans(text), F.coalesce("found", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))),
            lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind")),
        )
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def mask(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.struct(span["end"].alias("at"), F.concat(state["done"], kept, F.lit("<"), F.upper(span["kind"]), F.lit(">")).alias("done"))
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))
        return F.when(span["start"] >= state["at"], added).otherwise(inside)

    masked = F.aggregate(by_place, start, mask, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    return rows.withColumn("row", F.col("row").withField("text", F.when(F.size(by_place) > 0, masked).otherwise(text))).select("row.*")
