"""Find credentials in texts, by pattern and by a battery of randomness tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import materialize

# Kind, pattern, least length, and the group whose length counts.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    ("access", r"AKIA[A-Z0-9]+", 18, 0),
    ("hex", r"[0-9a-f]{16,}", 16, 0),
)
_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}=*"  # equals signs only fill up the end of an encoded string
# Alphabets by inferred encoding; the first that fits counts.
_ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
_SPAN = "array<struct<first: int, end: int, kind: string, value: string>>"


def _spans(text: Column, kind: str, pattern: str, least: int, group: int) -> Column:
    """Places of the pattern's matches: the text between matches and the matches themselves
    alternate, so their lengths add up to the places."""
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.zip_with(F.slice(gaps, 1, F.size(whole)), F.arrays_zip(whole.alias("w"), judged.alias("j")),
                         lambda g, m: F.struct(F.length(g).alias("gap"), m["w"].alias("w"), m["j"].alias("j")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(so_far: Column, m: Column) -> Column:
        first = so_far["at"] + m["gap"]
        end = first + F.length(m["w"])
        span = F.struct(first.alias("first"), end.alias("end"), F.lit(kind).alias("kind"), m["w"].alias("value"))
        found = F.when(F.length(m["j"]) >= least, F.array_append(so_far["found"], span)).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.cast(_SPAN).alias("found"))

    found = F.aggregate(matches, start, step, lambda x: x["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, to seven decimals."""
    a = F.abs(z)
    t = 1 / (1 + 0.2316419 * a)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-a * a / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(candidates: DataFrame, value: str = "value") -> DataFrame:
    """Add ``p``: how well a string agrees with random letters of its inferred encoding.

    Three tests are combined by their smallest p-value, times three: chi-squared uniformity of
    the alphabet, the number of runs above and below its middle, and the correlation of
    neighbouring letters.
    """
    plain = F.regexp_replace(F.translate(value, "-_", "+/"), "=+$", "")
    alphabet = F.coalesce(*[F.when(plain.rlike(p), F.lit(a)) for p, a in _ENCODINGS])
    frame = candidates.withColumns({"_v": plain, "_a": alphabet})
    frame = frame.withColumns({"_n": F.length("_v").cast("double"), "_k": F.length("_a").cast("double")})
    frame = frame.withColumn("_c", F.filter(F.split("_v", ""), lambda c: c != ""))
    frame = frame.withColumn("_x", F.transform("_c", lambda c: F.instr(F.col("_a"), c).cast("double")))
    n, k, x = F.col("_n"), F.col("_k"), F.col("_x")
    total = lambda array, f=lambda v: v: F.aggregate(array, F.lit(0.0), lambda s, v: s + f(v))
    squares = total(F.transform("_c", lambda c: n - F.length(F.replace(F.col("_v"), c, F.lit("")))))
    spread = 2 / (9 * (k - 1))
    uniform = _upper_tail((F.pow((k / n * squares - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
    frame = frame.withColumns({"_p1": uniform, "_m": total(x) / n, "_hi": total(F.transform(x, lambda v: (v > k / 2).cast("double")))})
    pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
    runs = 1 + total(F.transform(pairs, lambda p: ((p["a"] > k / 2) != (p["b"] > k / 2)).cast("double")))
    both = 2 * F.col("_hi") * (n - F.col("_hi"))
    deviation = F.sqrt(both * (both - n) / (n * n * (n - 1)))
    mean = F.col("_m")
    serial = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)))
    serial = F.try_divide(serial, total(F.transform(x, lambda v: (v - mean) * (v - mean)))) * F.sqrt(n)
    frame = frame.withColumns({
        "_p2": F.when(both > n, 2 * _upper_tail(F.abs(F.try_divide(runs - 1 - both / n, deviation)))).otherwise(0.0),
        "_p3": F.coalesce(2 * _upper_tail(F.abs(serial)), F.lit(0.0)),
    })
    least = F.least("_p1", "_p2", "_p3") * 3
    return frame.withColumn("p", F.least(F.lit(1.0), least)).drop("_v", "_a", "_n", "_k", "_c", "_x", "_p1", "_p2", "_p3", "_m", "_hi")


def _not_ordinary(tested: DataFrame, rate: float) -> DataFrame:
    """Strings that stay random after controlling false discoveries (Benjamini and Hochberg)
    among strings of like length, since a short string gives the tests less to go by.

    A discovery is a string that isn't random. p-values are counted in classes of a twentieth of
    a power of ten, so that each length has at most 400 counts to add up.
    """
    tested = tested.withColumns({
        "_length": F.floor(F.log2(F.length("value")) * 2).cast("int"),
        "_class": F.least(F.lit(399), F.floor(-F.log10(F.greatest("p", F.lit(1e-20))) * 20)).cast("int"),
    })
    counts = tested.groupBy("_length", "_class").agg(F.count("p").alias("n"))
    per_length = counts.groupBy("_length").agg(F.sum("n").alias("all"), F.collect_list(F.struct("_class", "n")).alias("c"))
    cut = per_length.select("_length", "all", "c", F.explode("c").alias("own")).select(
        "_length", "all", "own._class",
        F.aggregate(F.filter("c", lambda o: o["_class"] >= F.col("own._class")), F.lit(0).cast("long"),
                    lambda s, o: s + o["n"]).alias("below"),
    ).where(F.pow(F.lit(10.0), -F.col("_class") / 20) <= rate * F.col("below") / F.col("all"))
    cut = cut.groupBy("_length").agg(F.min("_class").alias("cut"))
    kept = tested.join(F.broadcast(cut), "_length", "left").where(F.col("cut").isNull() | (F.col("_class") < F.col("cut")))
    return kept.drop("_length", "_class", "cut")


def find_secrets(documents: DataFrame, *, rate: float = 0.05) -> DataFrame:
    """Places of secrets in every text: doc_id and ``secrets``, an array of (first, end, kind)
    in code points, ordered by first and then kind in the order assign, access, hex, random.

    The first three kinds follow ``PATTERNS``. Kind random adds strings of 20 or more letters
    of an encoding that pass the randomness tests, unless a pattern's match covers a part of them.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_spans(text, *p) for p in PATTERNS])
    named = documents.where(F.col("doc_id").isNotNull())
    scanned = materialize(
        named.select("doc_id", base.alias("base"), _spans(text, "random", _CANDIDATE, 20, 0).alias("candidates")),
        "secret-candidates",
    )
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["first"] < c["end"]) & (c["first"] < b["end"])))
    each = scanned.select("doc_id", F.explode(free).alias("c")).select("doc_id", "c.*").distinct()
    added = _not_ordinary(randomness(each), rate).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "end", "kind", "value")).alias("added")
    )
    kinds = F.array(*[F.lit(p[0]) for p in PATTERNS], F.lit("random"))
    all_spans = F.concat("base", F.coalesce("added", F.array().cast(_SPAN)))
    ordered = F.array_sort(F.transform(all_spans, lambda s: F.struct(
        s["first"].alias("first"), F.array_position(kinds, s["kind"]).alias("o"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return scanned.join(added, "doc_id", "left").select(
        "doc_id", F.transform(ordered, lambda s: F.struct(s["first"], s["end"], s["kind"])).alias("secrets")
    )


def redact(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """The text with each place of ``secrets`` (ordered by first) replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(so_far: Column, s: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, s["first"] - so_far["at"])
        kept = F.when(s["first"] >= so_far["at"], F.concat(so_far["kept"], before, F.lit(mark))).otherwise(so_far["kept"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), kept.alias("kept"))

    rest = lambda x: F.concat(x["kept"], F.substring(text, x["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
