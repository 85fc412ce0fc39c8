"""Personal data by patterns that are bootstrapped from known identifiers.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form; these are the seeds. The two words before a seed make a lexical
pattern. Patterns and the identifiers they introduce form a graph on which
confidence flows back and forth: a pattern is worth the share of its uses that
introduce an identifier, and an identifier of unknown form is worth its best
pattern. Patterns that end up confident point out words with digits that no
form describes. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import measured_join_side
from ledgerlens.session import checkpoint_root

#: Forms of the seeds, in the order of listing. Quantifiers with ++ don't give back, so long runs take linear time. A
#: match starts at the beginning of a run, or (\G) where the match before it ended, as the leftmost match does.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words with a digit: what patterns may discover.
_WORD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Letters that a pattern looks back on.
_CONTEXT = 80


def _occurrences(kind: str, form: str, hint: Column) -> Column:
    """All matches of a form, each with the length and the last words of the text between it and the match before."""
    gaps = F.transform(F.split("text", form, -1), lambda g: F.struct(
        F.length(g).alias("gap"), F.substr(g, F.greatest(F.length(g) - _CONTEXT + 1, F.lit(1))).alias("before")))
    matches = F.regexp_extract_all("text", F.lit(form), F.lit(0))
    found = F.zip_with(F.slice(gaps, F.lit(1), F.size(gaps) - 1), matches, lambda g, m: F.struct(
        F.lit(kind).alias("kind"), g["gap"].alias("gap"), g["before"].alias("before"), m.alias("value")))
    return F.when(hint, found)


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _find_forms(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end, value, context) of every seed and every word with a digit, kind "word"."""
    digit = F.col("text").rlike("[0-9]")
    hints = {"email": F.contains("text", F.lit("@")), "ip": digit & F.col("text").rlike(r"[0-9]\.[0-9]"), "card": digit,
             "phone": F.contains("text", F.lit("+")), "word": digit}
    found = [_occurrences(kind, form, hints[kind]) for kind, form in {**KINDS, "word": _WORD}.items()]
    rows = (docs.select("doc_id", F.explode(F.array_compact(F.array(*found))).alias("found"))
            .select("doc_id", F.posexplode("found").alias("place", "x")))
    so_far = Window.partitionBy("doc_id", "x.kind").orderBy("place")
    end = F.sum(F.col("x.gap") + F.length("x.value")).over(so_far)
    words = F.lower(F.regexp_extract("x.before", r"(\S+\s+\S+)\s*$", 1))
    return (rows.select("doc_id", "x.kind", (end - F.length("x.value")).alias("start"), end.alias("end"), "x.value",
                        F.regexp_replace(words, r"\s+", " ").alias("context"))
            .where(_valid(F.col("kind"), F.col("value"))))


def _unknown(found: DataFrame) -> DataFrame:
    """The words with digits that no seed overlaps."""
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    seed = lambda c: F.when(F.col("kind") != "word", F.col(c))
    reach = F.max(seed("end")).over(in_text.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.min(seed("start")).over(in_text.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return (found.withColumn("reach", reach).withColumn("following", following)
            .where((F.col("kind") == "word") & (F.coalesce("reach", F.lit(0)) <= F.col("start"))
                   & (F.coalesce("following", F.col("end")) >= F.col("end"))).drop("reach", "following", "kind"))


def _uses(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(context, uses): how often each of these pairs of words occurs.

    All pairs are counted by their hashes first, so that the join has one row for each pair and not for each use.
    """
    words = F.split(F.lower("text"), r"\s+")
    pairs = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1),
                       lambda a, b: F.xxhash64(F.concat(a, F.lit(" "), b)))
    counted = (docs.select(words.alias("words")).where("size(words) > 1").select(F.explode(pairs).alias("pair"))
               .groupBy("pair").agg(F.count(F.lit(1)).alias("uses")))
    asked = measured_join_side(contexts.select("context", F.xxhash64("context").alias("pair")), ["context"])
    return counted.join(asked, "pair").select("context", "uses")


def _discover(docs: DataFrame, found: DataFrame, support: int, confidence: float, rounds: int) -> DataFrame:
    """(doc_id, kind, start, end) of words that confident patterns introduce.

    Unknown words are counted by context and value before they meet the patterns.
    """
    seeds = found.where("kind <> 'word' AND context <> ''")
    patterns = (seeds.groupBy("kind", "context").agg(F.count_distinct("value").alias("values"), F.count(F.lit(1)).alias("seeds"))
                .where(F.col("values") >= support).select("kind", "context", "seeds"))
    uses = _uses(docs, patterns.select("context").distinct())
    scored = patterns.join(uses, "context").withColumn("score", F.col("seeds") / F.col("uses")).checkpoint()
    unknown = _unknown(found).checkpoint()
    edges = (unknown.groupBy("context", "value").agg(F.count(F.lit(1)).alias("times"))
             .join(scored.select("kind", "context"), "context").checkpoint())
    for _ in range(rounds):
        worth = (edges.join(scored.select("kind", "context", "score"), ["kind", "context"])
                 .groupBy("kind", "value").agg(F.max("score").alias("worth")))
        gained = (edges.join(worth, ["kind", "value"]).groupBy("kind", "context")
                  .agg(F.sum(F.col("times") * F.col("worth")).alias("gained")))
        scored = (scored.join(gained, ["kind", "context"], "left")
                  .select("kind", "context", "seeds", "uses", F.least(F.lit(1.0), (
                      F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("uses")).alias("score")).checkpoint())
    best = scored.where(F.col("score") >= confidence).groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return unknown.join(best, "context").select("doc_id", "kind", "start", "end")


def personal_data(docs: DataFrame, support: int = 3, confidence: float = 0.6, rounds: int = 3) -> DataFrame:
    """Find identifiers of persons in every text.

    Returns one row per row of ``docs``: doc_id, n_email, n_ip, n_card and
    n_phone (seeds), base_sha256 (digest of the seeds' spans), spans (seeds and
    discoveries as ``kind:start:end``, comma-joined, in characters, end
    exclusive, by start and kind) and n_discovered. Null texts count as empty.
    A pattern needs ``support`` different seeds and must introduce an
    identifier in a share of ``confidence`` of all its uses in the corpus.
    Ids should be unique; rows without an id come back without spans.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    found = _find_forms(docs.where("doc_id IS NOT NULL AND text IS NOT NULL")).checkpoint()
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    span = F.struct("start", order[F.col("kind")].alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"), "base")
    each = (found.where("kind <> 'word'").select("doc_id", "kind", "start", "end", F.lit(True).alias("base"))
            .unionByName(_discover(docs, found, support, confidence, rounds).withColumn("base", F.lit(False))))
    counts = [F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS]
    listed = each.groupBy("doc_id").agg(*counts, F.count_if(~F.col("base")).alias("n_discovered"), F.sort_array(F.collect_list(span)).alias("all"))
    base = F.array_join(F.filter("all", lambda s: s["base"])["span"], ",")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (docs.select("doc_id").join(listed, "doc_id", "left")
            .select("doc_id", *[zero(f"n_{kind}") for kind in KINDS], F.sha2(F.coalesce(base, F.lit("")), 256).alias("base_sha256"),
                    F.coalesce(F.array_join("all.span", ","), F.lit("")).alias("spans"), zero("n_discovered")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` of a folder."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
