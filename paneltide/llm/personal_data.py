"""Personal data in texts: fixed rules, and more identifiers by the words before them.

The rules find e-mail addresses, IP addresses, card and phone numbers. Their
findings are seeds: the two words before a seed make a pattern, a pattern is
trusted if seeds follow it far more often than they follow ordinary words and if
most identifiers that follow it are seeds or are trusted themselves, and a
trusted pattern marks the other identifiers that follow it. Patterns and
identifiers score each other in turns, as two sides of one graph. All of it is
built from Spark's own functions.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.common import checkpointed, read_table, restored, rewritten, set_aside

# Each pattern starts with a digit or sign that most text lacks, so it is given up at once nearly everywhere.
# What belongs to a match before that is added from HEADS: everything after the last character of that class.
# An address needs some of it, and since the last match (\G). Possessive quantifiers (++) keep the time linear in very long runs.
RULES = {
    "email": r"@(?<=[A-Za-z0-9._%+-]@)(?<!\G@)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = r"[0-9@]\S*+"
HEADS = {"email": r"[^A-Za-z0-9._%+-]", "identifiers": r"\s"}
# Groups of digits that belong to one number, as in "555 123 4567" or "030 / 12 34": how one ends, what is between (less than all that is kept of a gap), the next.
GROUP_END, GROUP_GAP, NEXT_GROUP = r"[0-9)-]$", r"^[\x20()./-]{1,79}$", r"^\(?[0-9][^\p{L}@]*$"
KINDS = [*RULES, "other"]
SLOTS = 2**16


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of a rule's pattern is what the rule is after."""
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def placed(text: Column, found: Column, pattern: str, head: str | None = None, context: bool = False) -> Column:
    """``found``, all matches of ``pattern``, with their character offsets, and with the end of the text between them if ``context`` is set.

    With ``head``, a match also takes the text before it, back to the last character of that class or to the match before.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    before = lambda gap: F.regexp_replace(gap, f"(?s)^.*{head}", "") if head else F.lit("")
    parts = F.zip_with(found, gaps, lambda m, gap: F.struct(gap.alias("gap"), before(gap).alias("head"), m.alias("found")))
    kind = "struct<start:int,end:int,found:string" + (",before:string>" if context else ">")
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))

    def place(state: Column, m: Column) -> Column:
        end = state["at"] + F.length(m["gap"]) + F.length(m["found"])
        start = state["at"] + F.length(m["gap"]) - F.length(m["head"])
        fields = [start.alias("start"), end.alias("end"), F.concat(m["head"], m["found"]).alias("found")]
        if context:
            fields.append(F.lower(F.right(F.left(m["gap"], F.length(m["gap"]) - F.length(m["head"])), F.lit(80))).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(*fields)).alias("out"))

    return F.when(F.size(found) > 0, F.aggregate(parts, empty, place)["out"]).otherwise(F.array().cast(f"array<{kind}>"))


def mark_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, the spans of each rule, and ``identifiers``: words with a digit or an @, and the text before them.

    The matches are a step of their own, so that texts are searched once for them and only those with any are split.
    """
    text, patterns = F.coalesce("text", F.lit("")), RULES | {"identifiers": IDENTIFIER}
    marked = docs.withColumn("row", F.monotonically_increasing_id())
    marked = marked.withColumns({kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()})
    spans = {}
    for kind, pattern in patterns.items():
        spans[kind] = placed(text, F.col(kind), pattern, HEADS.get(kind), context=kind == "identifiers")
        if kind in RULES:
            good = F.filter(spans[kind], partial(lambda kind, m: is_valid(kind, m["found"]), kind))
            spans[kind] = F.transform(good, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    return marked.withColumns(spans)


def whole_identifiers(marked: DataFrame) -> DataFrame:
    """(row, start, end, pattern, value, seed) for each identifier of ``mark_rules`` that has two words before it.

    Words under the same span of a rule are one seed, whose value is the text of
    that span. Of the other words, neighbouring groups of digits are one identifier.
    """

    def rule(word: Column) -> Column:
        over = lambda s: (s["start"] < word["end"]) & (s["end"] > word["start"])
        return F.array_min(F.concat(*(F.filter(kind, over) for kind in RULES)))

    def continues(last: Column, word: Column) -> Column:
        number = last["found"].rlike(GROUP_END) & word["before"].rlike(GROUP_GAP) & word["found"].rlike(NEXT_GROUP)
        return last.isNotNull() & last["rule"].eqNullSafe(word["rule"]) & (word["rule"].isNotNull() | number)

    words = marked.select("row", F.transform("identifiers", lambda w: w.withField("rule", rule(w))).alias("words"))
    first = F.transform("words", lambda w, i: F.when(~continues(F.get("words", i - 1), w), i))
    words = words.withColumn("firsts", F.array_compact(first))
    joined = F.transform("firsts", lambda i, k: F.slice("words", i + 1, F.coalesce(F.get("firsts", k + 1), F.size("words")) - i))
    found = words.select("row", F.explode(joined).alias("i")).withColumn("first", F.col("i")[0])
    text = F.array_join(F.transform("i", lambda w, k: F.when(k == 0, w["found"]).otherwise(F.concat(w["before"], w["found"]))), "")
    span = F.substring(text, F.greatest(F.col("first.rule.start") - F.col("first.start"), F.lit(0)) + 1, F.col("first.rule.end") - F.col("first.rule.start"))
    return found.select(
        "row",
        "first.start",
        F.element_at("i", -1)["end"].alias("end"),
        F.regexp_replace(F.regexp_extract("first.before", r"(\S+\s+\S+)\s+$", 1), r"\s+", " ").alias("pattern"),
        F.lower(F.coalesce(span, text)).alias("value"),
        F.col("first.rule").isNotNull().alias("seed"),
    ).where("pattern <> ''")


def occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, times): how often each of ``patterns`` stands before another word in ``texts``, if it does.

    A bitmap of fixed size tells most other pairs of words from them before any are
    shuffled; the few that pass it are returned too. All other words are counted
    under NULL, so that the times add up to the number of words.
    """
    code = F.xxhash64("pattern")
    slot, bit = F.pmod(code, F.lit(SLOTS)).cast("int"), F.shiftrightunsigned(code, 58).cast("int")
    masks = patterns.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mask"))
    filled = dict(masks.groupBy("slot").agg(F.bit_or("mask")).collect())
    bitmap = pa.table({"bits": pa.array([[filled.get(i, 0) for i in range(SLOTS)]], pa.list_(pa.int64()))})
    bitmap = texts.sparkSession.createDataFrame(bitmap).scalar()
    words = texts.select(F.split(F.lower("text"), r"\s+").alias("words"))
    # The outer form, since Spark filters for the other one by splitting every text again.
    words = words.select("words", F.posexplode_outer("words").alias("i", "word"))
    pair = F.concat("word", F.lit(" "), F.get("words", F.col("i") + 1))
    pairs = words.select("word", F.when(F.get("words", F.col("i") + 2) != "", pair).alias("pattern"))
    asked = F.when(F.getbit(F.get(bitmap, slot), bit) == 1, F.col("pattern"))
    return pairs.groupBy(asked.alias("pattern")).agg(F.count("word").alias("times"))


def telling_patterns(seen: DataFrame, texts: DataFrame, least_seeds: int, contrast: float) -> DataFrame:
    """Patterns that ``least_seeds`` different seeds follow, with odds of ``contrast`` times those after any two words."""
    seeds = seen.where("seed").groupBy("pattern").agg(F.countDistinct("value").alias("values"), F.count("*").alias("seeds"))
    seeds = checkpointed(seeds)
    often = checkpointed(seeds.where(F.col("values") >= least_seeds).select("pattern", "seeds"))
    if often.isEmpty():
        return often.select("pattern")
    times = checkpointed(occurrences(texts, often.select("pattern")))
    every = times.agg(F.sum("times")).first()[0]
    after_any = seeds.agg(F.sum("seeds")).first()[0]
    odds = after_any / max(1, every - after_any)
    # A pattern with a word too long to be kept whole is not found in the texts; its seeds are all that is known of it.
    plain = F.greatest(F.coalesce("times", F.lit(0)) - F.col("seeds"), F.lit(0))
    counted = often.join(times, "pattern", "left")
    return checkpointed(counted.where(F.col("seeds") >= contrast * odds * plain).select("pattern"))


def trusted_patterns(seen: DataFrame, telling: DataFrame, rounds: int, least_trust: float) -> DataFrame:
    """Those of the ``telling`` patterns whose identifiers are mostly seeds, or trusted because of other patterns.

    ``seen`` has pattern, value and seed. A pattern's trust is the mean score of
    the distinct values that follow it; a value's score is 1 for a seed and else
    the highest trust of its patterns. Only values and patterns in touch with a
    seed can score.
    """
    pairs = checkpointed(seen.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("int")).alias("seed")))
    scores = pairs.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for turn in range(rounds):
        trust = pairs.join(telling, "pattern", "left_semi").join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("trust"))
        trust = checkpointed(trust.where("trust > 0"))
        if turn < rounds - 1:
            raised = F.max(F.greatest(F.col("seed").cast("double"), F.coalesce("trust", F.lit(0.0))))
            scores = pairs.join(trust, "pattern", "left").groupBy("value").agg(raised.alias("score"))
    return trust.where(F.col("trust") >= least_trust).select("pattern")


def find_personal_data(
    docs: DataFrame, rounds: int = 3, least_seeds: int = 3, least_trust: float = 0.7, contrast: float = 10.0, keep_text: bool = False
) -> DataFrame:
    """``docs`` with an array of spans (start, end in characters, end exclusive) for each of ``KINDS``.

    ``other`` holds identifiers found by their context alone: they follow a
    pattern of two words that at least ``least_seeds`` different seeds follow too,
    with odds of at least ``contrast`` times those after any two words, and whose
    trust reaches ``least_trust``. Null and empty texts have no spans.
    Only doc_id is kept of the other columns, or all of them with ``keep_text``;
    columns named like a kind are replaced.
    """
    marked = mark_rules(docs if keep_text else docs.select("doc_id", "text"))
    marked = rewritten(marked, "marked") if keep_text else checkpointed(marked.drop("text"))
    seen = checkpointed(whole_identifiers(marked))
    telling = telling_patterns(seen, marked if keep_text else docs, least_seeds, contrast)
    trusted = trusted_patterns(seen, telling, rounds, least_trust)
    more = seen.where("not seed").join(trusted, "pattern", "left_semi")
    more = more.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("other"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return marked.drop("identifiers").join(more, "row", "left").withColumn("other", F.coalesce("other", nothing)).drop("row")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets, such as ``<email>``.

    Overlapping spans become one, named by the first. All rows and columns stay;
    null texts stay null.
    """
    found = find_personal_data(set_aside(docs, "text"), keep_text=True)
    named = [F.transform(k, partial(lambda k, s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(k).alias("kind")), k)) for k in KINDS]
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        apart = s["start"] >= state["at"]
        out = F.when(apart, F.concat(state["out"], gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    spans = F.sort_array(F.concat(*named))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, finish)).otherwise(F.col("text"))
    return restored(found.withColumn("text", clean), docs.columns, "text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans each rule finds, a digest of them, and all spans with those found by context."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    told = {k: F.transform(k, partial(lambda k, s: F.concat_ws(":", F.lit(k), s["start"].cast("string"), s["end"].cast("string")), k)) for k in KINDS}
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in RULES),
        F.sha2(F.array_join(F.concat(*(told[k] for k in RULES)), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*told.values()), ",").alias("spans"),
    )
