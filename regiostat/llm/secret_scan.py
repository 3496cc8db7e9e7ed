"""Finding secrets in text: known forms, and tokens that look random.

Known forms are assignments to names such as ``password``, cloud access keys and
long hexadecimal runs.  Other tokens of at least 20 characters that have a digit
or nothing but letters go through a battery of randomness tests over the alphabet that their characters
suggest: chi-squared for even use of the alphabet, runs above and below its
middle, and serial correlation.  Fisher's method joins the three p-values.
Random tokens have evenly spread p-values, ordinary ones small ones.  For each
length class, tokens of letters apart, a histogram of the p-values gives the cutoff above which at most
a share ``false_share`` of the reported tokens is expected to be ordinary:
short tokens, which the tests tell apart badly, need a higher p-value.

Only SQL functions are used.  Positions come from the lengths of matches and of
the text between them, summed per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.llm.lookup import rows_with_keys
from regiostat.session import materialize

#: Kind, what a text must match to be searched, pattern, group that is measured, its least length.
KNOWN = [
    ("assign", r"(?i)passw|secret|token|api_?key",
     r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 6),
    ("access", "AKIA", "(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", "[0-9a-f]{24}", "([0-9a-f]+)", 1, 24),
]
#: Whole tokens of 20 characters or more, with a digit or of letters only; only their starts are tried.
_TOKEN = ("((?<![A-Za-z0-9+/_=-])(?=[A-Za-z]++(?![0-9+/_=-])|[A-Za-z+/_=-]*+[0-9])"
          "[A-Za-z0-9+/_=-]{20,}+)")
#: Alphabets by the first pattern that a token matches.  Other tokens are taken as base 64.
_ALPHABETS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
]
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_BINS = 50


def _search(text: Column, kind: str, hint: str, pattern: str, group: int) -> dict[str, Column]:
    """Leftmost non-overlapping matches: their lengths, a group of each, and the gaps before."""
    searched = text.rlike(hint)
    return {f"{kind}_gaps": F.when(searched, F.transform(F.split(text, pattern, -1), F.length)),
            f"{kind}_sizes": F.when(searched, F.transform(
                F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)),
            f"{kind}_parts": F.when(searched, F.regexp_extract_all(text, F.lit(pattern),
                                                                   F.lit(group)))}


def _spans(rows: DataFrame, kind: str) -> DataFrame:
    """One row per match of a kind: ``row, kind, start, end, part`` (the measured group)."""
    sizes = F.col(f"{kind}_sizes")
    each = rows.where(F.size(sizes) > 0).select("row", F.posexplode(F.arrays_zip(
        F.slice(f"{kind}_gaps", 1, F.size(sizes)).alias("gap"), sizes.alias("size"),
        F.col(f"{kind}_parts").alias("part"))).alias("i", "m")) \
        .select("row", "i", "m.gap", "m.size", "m.part")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row").orderBy("i"))
    return each.select("row", F.lit(kind).alias("kind"), (end - F.col("size")).alias("start"),
                       end.alias("end"), "part")


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (to about 0.0002)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def _two_sided(z: Column) -> Column:
    return F.least(F.lit(1.0), 2 * _upper_tail(F.abs(z)))


def randomness(tokens: DataFrame, column: str) -> DataFrame:
    """Add ``p``: how well the token's characters agree with random ones (0 to 1)."""
    alphabet = F.lit(_BASE64)
    for pattern, letters in reversed(_ALPHABETS):
        alphabet = F.when(F.col(column).rlike(pattern), F.lit(letters)).otherwise(alphabet)
    plain = F.translate(F.rtrim(F.translate(column, "=", " ")), "-_ ", "+/")
    out = tokens.withColumns({"__k": alphabet, "__text": plain}).withColumns({
        "__n": F.length("__text").cast("double"), "__size": F.length("__k").cast("double"),
        "__v": F.transform(F.filter(F.split("__text", ""), lambda c: c != ""),
                           lambda c: F.instr(F.col("__k"), c).cast("double"))})
    n, k = F.col("__n"), F.col("__size")
    squares = F.aggregate(F.array_distinct("__v"), F.lit(0.0), lambda a, c: a + F.pow(
        F.size(F.filter("__v", lambda x: x == c)).cast("double"), F.lit(2.0)))
    free = k - 1
    chi = _upper_tail((F.pow(F.greatest(F.lit(0.0), squares * k / n - n) / free, F.lit(1 / 3))
                       - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    high = F.transform("__v", lambda x: (x > k / 2).cast("int"))
    ups = F.aggregate(high, F.lit(0), lambda a, x: a + x).cast("double")
    downs = n - ups
    pairs = F.arrays_zip(F.slice("__v", 1, F.size("__v") - 1).alias("a"),
                         F.slice("__v", 2, F.size("__v") - 1).alias("b"))
    runs = 1 + F.aggregate(pairs, F.lit(0), lambda a, x: a + (
        (x["a"] > k / 2) != (x["b"] > k / 2)).cast("int"))
    mean_runs = 2 * ups * downs / n + 1
    spread = (mean_runs - 1) * (mean_runs - 2) / (n - 1)
    runs_p = F.when((ups == 0) | (downs == 0), F.lit(1e-6)).otherwise(
        _two_sided((runs - mean_runs) / F.sqrt(F.greatest(spread, F.lit(1e-9)))))
    mean = F.aggregate("__v", F.lit(0.0), lambda a, x: a + x) / n
    out = out.withColumn("__mean", mean)
    total = F.aggregate("__v", F.lit(0.0), lambda a, x: a + F.pow(x - F.col("__mean"), F.lit(2.0)))
    together = F.aggregate(pairs, F.lit(0.0), lambda a, x: a + (x["a"] - F.col("__mean"))
                           * (x["b"] - F.col("__mean")))
    serial = F.when(total == 0, F.lit(1e-6)).otherwise(
        _two_sided(together / F.greatest(total, F.lit(1e-9)) * F.sqrt(n)))
    out = out.withColumn("__half", -sum(F.log(F.greatest(p, F.lit(1e-12)))
                                        for p in (chi, runs_p, serial)))
    half = F.col("__half")
    joined = F.exp(-half) * (1 + half + half * half / 2)
    return out.withColumn("p", F.when(n < 2, F.lit(0.0)).otherwise(joined)) \
        .drop("__k", "__text", "__n", "__size", "__v", "__mean", "__half")


def random_tokens(tokens: DataFrame, false_share: float) -> DataFrame:
    """Tokens (``part``) reported as random, by the cutoff of their length class.

    Each different token counts once for the cutoff, however often it was copied,
    and is reported in all its places or in none.
    """
    tested = materialize(
        randomness(tokens.select("part").distinct(), "part").withColumns({
            "class": F.struct(F.floor(F.log2(F.length("part").cast("double")) * 2).alias("length"),
                              F.col("part").rlike("[0-9]").alias("digits")),
            "bin": F.least(F.lit(_BINS - 1), F.floor(F.col("p") * _BINS))}), "tested-tokens")
    counts = tested.groupBy("class", "bin").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("class").orderBy(F.desc("bin")))
    even = F.sum(F.when(F.col("bin") >= _BINS // 2, F.col("n")).otherwise(0)).over(
        Window.partitionBy("class")) * 2
    # Random tokens spread evenly over the bins; what is above their share is ordinary.
    ordinary = F.col("above") - F.col("even") * (1 - F.col("bin") / F.lit(_BINS))
    cutoffs = (counts.withColumns({"above": above, "even": even})
               .where(ordinary <= false_share * F.col("above"))
               .groupBy("class").agg(F.min("bin").alias("cutoff")))
    key = F.xxhash64("part").alias("token")
    accepted = tested.join(cutoffs, "class").where("bin >= cutoff").select(key)
    return rows_with_keys(tokens.withColumn("token", key), accepted, "token").drop("token")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = 0.1) -> DataFrame:
    """Spans of secrets in every document.

    Returns per row of ``docs``: its id, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``known`` and ``spans`` (the known ones, and all, as
    ``kind:start:end`` joined by commas; code points, end exclusive; in order
    of start, then of kind).  A document without secrets, a null text among
    them, has zeros and empty strings.  Repeated rows are scanned each.  An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    searched = _search(text, "random", "[A-Za-z0-9+/_=-]{20}", _TOKEN, 1)
    for kind, hint, pattern, group, _ in KNOWN:
        searched |= _search(text, kind, hint, pattern, group)
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        *[column.alias(name) for name, column in searched.items()]), "secret-matches")
    found = random_tokens(_spans(rows, "random"), false_share).select("row", "kind", "start", "end")
    for kind, _, _, _, least in KNOWN:
        found = found.union(_spans(rows, kind).where(F.length("part") >= least).drop("part"))
    kinds = [*(k[0] for k in KNOWN), "random"]
    place = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    span = F.struct("start", place.alias("place"), F.concat_ws(":", "kind", "start", "end")
                    .alias("span"))
    per_row = found.groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("all"),
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in kinds])
    known = F.filter(F.coalesce("all", F.array()), lambda x: x["place"] < len(kinds))
    return (rows.select("row", "id").join(per_row, "row", "left")
            .select(F.col("id").alias(id_col),
                    *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds],
                    F.array_join(F.transform(known, lambda x: x["span"]), ",").alias("known"),
                    F.coalesce(F.array_join(F.transform("all", lambda x: x["span"]), ","),
                               F.lit("")).alias("spans")))
