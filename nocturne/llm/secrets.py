"""Secret scans: known forms of secrets, and strings too random to be text.

Three patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. A battery of tests then looks at every other long token of
code characters. Its encoding is inferred from its characters; a chi-squared
statistic measures how evenly it uses that alphabet, a runs test how often it
changes between letters and digits or cases, and a serial correlation of
neighbouring characters excludes sequences and repeats. Both statistics are
compared with what words would give at the same length, and a false-discovery
bound per length keeps short tokens, which chance can make look random, out.

Only built-in functions are used. Null and empty texts have no spans. Positions
are in code points, with exclusive ends. Repeated rows are judged alike; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nocturne.session import WorkTables

#: Kind, pattern, the group that must be long enough, and its least length.
KNOWN = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Share of random strings that may be none, and tests per token.
FALSE_SHARE = 0.01
TESTS = 2
#: In words, letters repeat so much more often than in an even alphabet, and kinds of characters change so seldom.
WORD_REPEATS = 0.065
WORD_CHANGES = 0.06
SPAN = "struct<start: int, kind: int, stop: int>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches whose ``group`` has ``least`` characters or more."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("match"),
        F.transform(checked, F.length).alias("checked"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["match"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"))
        kept = F.when(x["checked"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    spans = F.aggregate(lengths, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _randomness(tokens: DataFrame) -> DataFrame:
    """Add ``log_p``: the log10 bound on the chance that a word-like ``token`` looks so random."""
    chars = F.split("token", "")
    n = F.length("token")
    alphabet = (
        F.when(F.regexp_like("token", F.lit("^[0-9a-f]+$")) | F.regexp_like("token", F.lit("^[0-9A-F]+$")), 16)
        .when(F.regexp_like("token", F.lit("^[A-Z2-7]+=*$")), 32)
        .when(F.regexp_like("token", F.lit("^[A-Za-z0-9]+$")), 62)
        .otherwise(64)
    )
    repeats = F.aggregate(
        F.array_distinct("chars"),
        F.lit(0.0),
        lambda s, c: s + F.pow(F.size(F.filter("chars", lambda x: x == c)).cast("double"), F.lit(2)),
    )
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("token", "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "$1")) - 1
    codes = F.transform("chars", lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda s, c: s + c) / F.col("n")
    spread = F.aggregate("codes", F.lit(0.0), lambda s, c: s + (c - F.col("mean")) * (c - F.col("mean")))
    steps = F.zip_with(
        F.slice("codes", F.lit(1), F.col("n") - 1),
        F.slice("codes", F.lit(2), F.col("n") - 1),
        lambda a, b: (a - F.col("mean")) * (b - F.col("mean")),
    )
    serial = F.aggregate(steps, F.lit(0.0), lambda s, c: s + c) / F.greatest("spread", F.lit(1e-9))
    # Chi-squared of an even alphabet, and what words of this length would reach.
    chi = F.col("alphabet") * F.col("repeats") / F.col("n") - F.col("n")
    excess = F.col("alphabet") * F.lit(WORD_REPEATS) - 1
    of_words = (F.col("alphabet") - 1) + F.col("n") * excess
    even = (of_words - chi) / F.sqrt(2 * (F.col("alphabet") - 1) + 4 * F.col("n") * excess)
    lively = (F.col("changes") - F.col("n") * WORD_CHANGES) / F.sqrt(F.col("n") * WORD_CHANGES * (1 - WORD_CHANGES))
    strongest = F.greatest(F.lit(0.0), "even", "lively")
    bound = F.least(F.lit(0.0), F.log10(F.lit(float(TESTS))) - strongest * strongest / 2 * F.log10(F.lit(2.718281828)))
    return (
        tokens.withColumns({"chars": chars, "n": n, "alphabet": alphabet, "changes": changes})
        .withColumns({"repeats": repeats, "codes": codes, "mean": mean})
        .withColumn("spread", spread)
        .withColumns({"serial": serial, "even": F.when(excess > 0, even).otherwise(0.0), "lively": lively})
        .withColumn("log_p", F.when(F.abs("serial") * F.sqrt("n") <= 3, bound).otherwise(0.0))
        .drop("chars", "codes", "mean", "spread", "repeats", "changes", "alphabet", "serial", "even", "lively")
    )


def _discoveries(tested: DataFrame) -> DataFrame:
    """Tokens that stay under the false-discovery bound among all tokens of like length."""
    classed = tested.withColumns({"size": F.floor(F.log2("n") * 2), "level": F.greatest(F.lit(-60), F.ceil("log_p")).cast("int")})
    rising = Window.partitionBy("size").orderBy("level")
    counts = classed.groupBy("size", "level").agg(F.count("*").alias("held"))
    passed = (
        counts.withColumn("below", F.sum("held").over(rising))
        .withColumn("all", F.sum("held").over(Window.partitionBy("size")))
        .where(F.pow(F.lit(10.0), F.col("level")) * F.col("all") <= FALSE_SHARE * F.col("below"))
        .groupBy("size")
        .agg(F.max("level").alias("limit"))
    )
    return classed.join(passed, "size").where(F.col("level") <= F.col("limit"))


def _text_of(spans: Column) -> Column:
    names = F.array(*(F.lit(k[0]) for k in KNOWN), F.lit("random"))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def secret_spans(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` of all finds in order; ``base_sha256`` is the
    checksum of the same list without those of the randomness tests.
    """
    text = F.coalesce("text", F.lit(""))
    with WorkTables(documents.sparkSession, "secrets") as work:
        known = [_spans(F.col("text"), i, *rule[1:]) for i, rule in enumerate(KNOWN)]
        tokens = _spans(F.col("text"), len(KNOWN), TOKEN, 0, 20)
        scanned = work.table(
            documents.select("doc_id", text.alias("text"))
            .select("doc_id", "text", F.array_sort(F.concat(*known)).alias("base"), tokens.alias("tokens"))
            .select(
                "doc_id",
                F.expr("uuid()").alias("row"),
                "base",
                F.transform(
                    F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["stop"]) & (t["start"] < b["stop"]))),
                    lambda t: F.struct(t.alias("span"), F.substring("text", t["start"] + 1, t["stop"] - t["start"]).alias("token")),
                ).alias("others"),
            )
        )
        others = scanned.select("row", F.explode("others").alias("o")).select("row", "o.span", "o.token")
        random = _discoveries(_randomness(others)).groupBy("row").agg(F.collect_list("span").alias("random"))
        count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
        spans = F.array_sort(F.concat("base", F.coalesce("random", F.array().cast(f"array<{SPAN}>"))))
        return work.keep(
            scanned.join(random, "row", "left").select(
                "doc_id",
                *(count(i).alias(f"n_{rule[0]}") for i, rule in enumerate(KNOWN)),
                F.sha2(_text_of(F.col("base")), 256).alias("base_sha256"),
                _text_of(spans).alias("spans"),
            )
        )
