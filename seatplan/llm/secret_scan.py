"""Find secrets in texts: known forms, and strings that look random.

Known forms are assignments to a telling name, access keys and long hex runs.
Further strings of letters, digits and signs are put to three tests of
randomness under the alphabet they seem to be written in: even use of the
alphabet (chi-squared), runs above and below its middle, and correlation of
neighbours.  Long words and names in program code often pass these too, so
each string also gets the chance that ordinary writing looks this much like
random signs, from how often letters follow each other in words and names.
In each length class, the Benjamini-Hochberg rule on these chances keeps the
expected share of ordinary strings among the finds under ``FALSE_SHARE``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.operators.ordering import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings long enough for the tests.
OPAQUE = r"[A-Za-z0-9+/_-]{16,}"
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
#: Strings with a lower score in the tests of randomness are too regular, such as rows of one sign or the alphabet.
LEAST_SCORE = 0.001
#: Length classes start at these lengths.
LENGTHS = (16, 20, 24, 32, 48, 64)
#: Chances are counted by their negative binary logarithm, up to this one.
MOST_BITS = 200

#: Half bits that each letter a-z (A is 0) costs after the letters a-z, one group each: from words of English, German,
#: French, Spanish, Italian, Portuguese, Dutch, Swedish, Finnish, Polish, Czech and Turkish, and names in program code.
AFTER_LETTER = (
    "MKIIRPKOKPLGIGNLRGIGLLOPMN GPNPFQQQGISGPPHPTILOHTRTJR GSMQGSSFHPJJQQFQTKOHKSTTQN GQQMDRQRGQQNQMGPTLLOJQQSOP "
    "LNJJLKMPLPMHKFPLPFGHONPKOO HRQNHIQSESTJQPEPTILKITSTPS HPQPESLLGTQKOIIOTIILHQQTRQ FSRODSTQGQPKONHSTKPIKSRTNT "
    "KMIKIJKRPOMIJFIMQKGHQLRORM EQPMDQQSISMQNLGOTRJNIORUSP FQNPFSONHTLJQMGOTKJIHPMTMR GPQLEHPQFRPHOOHOTRJJJQRRMQ "
    "EJQPERRSHTRNKOHHTRLOJSSTPS GQJHGMHPHRNOPLGPSRIGKMRTMP OKKIOLMPMQMJIFMJSFIIILLRRN FQMOGQQOITQIQPFJTGMIJRRTMR "
    "NTSRRTTTOTURTQRSRNROATMTTT GOLKEPKPHRNNKJHPQKJIKNPTLN IRJQEQOLHSLMOPJKRQIFJQPTLP GROPFPSGGTPNPPHOTHKJIRPSKP "
    "KKLMHLMQJOMHIGNJTGHHOOQPPM DRQRDRSSGTRPPNGRTNNSMRSTKR FRQMFQRHETQNRKHQUIKRMTPRJQ INFPHNRQGTQNNSMGTPNDPSRNLO "
    "GLINIONNKNLKIJIGTLGGLPLTNO FONMETOPGQNNLIINRPOMIPLTIM"
).replace(" ", "")
#: Half bits that a lower-case letter, capital, digit or sign costs after each of these.
AFTER_KIND = "BHKJ" "DCJH" "HHBG" "DDFG"
#: Ways in which ``randomness`` reads a string.
ALPHABETS = 10

_SPAN = "array<struct<start:int,end:int,found:string>>"


def spans_of(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, found), in characters; ``found`` is the group.

    The text between the matches gives their places.
    """
    whole, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    rows = F.arrays_zip(between.alias("gap"), whole.alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("found"))
    start = lambda done, x: done["at"] + F.char_length(x["gap"])
    end = lambda done, x: start(done, x) + F.char_length(x["whole"])
    span = lambda done, x: F.struct(start(done, x).alias("start"), end(done, x).alias("end"), x["found"].alias("found"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(
        F.filter(rows, lambda x: x["whole"].isNotNull()),
        zero,
        lambda done, x: F.struct(
            end(done, x).alias("at"), F.concat(done["spans"], F.array(span(done, x)).cast(_SPAN)).alias("spans")
        ),
        lambda done: done["spans"],
    )


def _if_any(text: Column, may: Column, spans: Column) -> Column:
    """Skips the costly search where a cheap test rules out any match."""
    return F.when(may, spans).otherwise(F.array().cast(_SPAN))


def _values(word: Column) -> Column:
    """Characters as places in the alphabet 0-9, A-Z, a-z and two signs."""
    code = F.ascii
    return F.transform(
        F.split(word, ""),
        lambda c: F.when(code(c) >= 97, code(c) - 61)
        .when(code(c) == 95, 63)
        .when(code(c) >= 65, code(c) - 55)
        .when(code(c) >= 48, code(c) - 48)
        .when(code(c) == 47, 63)
        .otherwise(62),
    )


def _tail(z: Column) -> Column:
    """Chance that a normal value lies at least |z| from its mean (logistic fit, error under 0.01)."""
    z = F.abs(z)
    return F.least(F.lit(1.0), 2 / (1 + F.exp(1.5976 * z + 0.070565989 * z * z * z)))


def _ordinary_bits(values: Column) -> Column:
    """Bits that ordinary writing needs for a string: the negative binary logarithm of its chance there.

    Letters depend on the one before within a word; a capital after a lower-case letter starts a new word.
    """
    kind = lambda v: F.when(v >= 62, 3).when(v >= 36, 0).when(v >= 10, 1).otherwise(2)
    letter = lambda v: (v - 10) % 26
    cost = lambda table, row, width, column: (F.ascii(F.substring(F.lit(table), row * width + column + 1, F.lit(1))) - 65) / 2
    alone = lambda v: F.when(v >= 62, 1.0).when(v >= 10, math.log2(26)).otherwise(math.log2(10))
    inside = lambda a, b: a.between(10, 61) & b.between(10, 61) & ~((a >= 36) & (b < 36))
    step = lambda a, b: cost(AFTER_KIND, kind(a), 4, kind(b)) + F.when(
        inside(a, b), cost(AFTER_LETTER, letter(a), 26, letter(b))
    ).otherwise(alone(b))
    return F.aggregate(_neighbours(values), 2 + alone(F.get(values, F.lit(0))), lambda bits, p: bits + step(p["a"], p["b"]))


def _neighbours(values: Column) -> Column:
    return F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values) - 1).alias("b"))


def randomness(words: DataFrame, word_col: str) -> DataFrame:
    """Add ``score`` and ``bits`` to strings of letters, digits and signs.

    ``score`` tells how well a string passes as random, from 0 to 1 (three
    times the least of three tails).  ``bits`` is the negative binary
    logarithm of the chance that ordinary writing looks as random: random
    signs produce the string 2^k times as often as writing does, and by
    Markov's inequality writing reaches this with a chance of 2^-k at most,
    in each alphabet.
    """
    w = F.col(word_col)
    is_all = lambda signs: w.rlike(f"^[{signs}]+$")
    # size of the inferred alphabet, and what to add to the places of digits, capitals and lower-case letters in it
    alphabets = (
        ("0-9a-f", 16, 0, 0, -26), ("0-9A-F", 16, 0, 0, 0), ("a-z", 26, 0, 0, -36), ("A-Z", 26, 0, -10, 0), ("A-Z2-7", 32, 24, -10, 0),
        ("0-9a-z", 36, 0, 0, -26), ("0-9A-Z", 36, 0, 0, 0), ("A-Za-z", 52, 0, -10, -10), ("A-Za-z0-9", 62, 0, 0, 0),
    )
    inferred = F.lit(None)
    for signs, *numbers in reversed((*alphabets, ("", 64, 0, 0, 0))):
        one = F.struct(*[F.lit(x).alias(k) for k, x in zip(("size", "digit", "capital", "small"), numbers)])
        inferred = F.when(is_all(signs), one).otherwise(inferred) if signs else one
    coded = words.withColumn("_plain", _values(w)).withColumn("_in", inferred).withColumn("_size", F.col("_in.size"))
    shift = lambda v: F.when(v >= 62, 0).when(v >= 36, F.col("_in.small")).when(v >= 10, F.col("_in.capital")).otherwise(F.col("_in.digit"))
    coded = coded.withColumn("_v", F.transform("_plain", lambda v: v + shift(v)))
    n = F.size("_v").cast("double")
    mean = (F.col("_size") - 1) / 2
    quarter = lambda q: F.size(F.filter("_v", lambda v: F.floor(v * 4 / F.col("_size")) == q))
    chi = sum((quarter(q) - n / 4) * (quarter(q) - n / 4) for q in range(4)) / (n / 4)
    # cube root makes a chi-squared value with 3 degrees of freedom nearly normal; only its upper tail speaks against randomness
    uneven = F.greatest((F.cbrt(chi / 3) - (1 - 2 / 27)) / F.sqrt(F.lit(2 / 27)), F.lit(0.0))
    pairs = _neighbours(F.col("_v"))
    turns = F.size(F.filter(pairs, lambda p: (p["a"] > mean) != (p["b"] > mean)))
    runs = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    total = lambda a, f: F.aggregate(a, F.lit(0.0), lambda s, x: s + f(x))
    spread = F.greatest(total(F.col("_v"), lambda v: (v - mean) * (v - mean)), F.lit(1e-9))
    serial = total(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)) / spread * F.sqrt(n)
    least = F.least(_tail(uneven), _tail(runs), _tail(serial))
    bits = _ordinary_bits(F.col("_plain")) - n * F.log2(F.col("_size")) - math.log2(ALPHABETS)
    return coded.withColumns({"score": F.least(F.lit(1.0), 3 * least), "bits": F.greatest(F.lit(0.0), bits)}).drop(
        "_plain", "_in", "_v", "_size"
    )


def _length_class(word: Column) -> Column:
    return sum((F.length(word) >= n).cast("int") for n in LENGTHS)


def thresholds(judged: DataFrame) -> DataFrame:
    """Lowest ``step`` to accept as ``least``, for each length class ``band`` in which any is.

    ``judged`` has the strings ``found``, with ``band`` and the whole bits
    ``step`` of their chance; a repeated string is one find.  The expected number of ordinary strings that
    reach a step is at most the count of all strings times 2^-step; it must
    stay under ``FALSE_SHARE`` of those that do reach it.  All different
    strings are counted; the table of counts has at most ``len(LENGTHS) * (MOST_BITS + 1)`` rows.
    """
    counts = judged.groupBy("band", "step").agg(F.count_distinct("found").alias("n"))
    band = Window.partitionBy("band")
    reach, total = F.sum("n").over(band.orderBy(F.desc("step"))), F.sum("n").over(band)
    return (
        counts.withColumn("ok", total * F.pow(F.lit(2.0), -F.col("step")) <= FALSE_SHARE * reach)
        .where("ok")
        .groupBy("band")
        .agg(F.min("step").alias("least"))
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns ``id_col`` and ``secrets array<struct<start, kind, end, found>>``
    ordered by start, then by kind: 0 an assignment (``found`` is the value,
    6 characters at least), 1 an access key, 2 a hex run, 3 a string that
    looks random and overlaps none of the others.  Places count
    characters, the end is exclusive.  One row per input row; null and empty
    texts have none, null and repeated keys are kept.  Other columns are left
    out.
    """
    text = F.col("_text")
    source = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    assign = F.filter(spans_of(text, ASSIGN, 2), lambda s: F.length(s["found"]) >= 6)
    found = materialize(
        source.select(
            F.monotonically_increasing_id().alias("_row"),
            "_id",
            _if_any(text, (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))), assign).alias("assign"),
            _if_any(text, F.contains(text, F.lit("AKIA")), spans_of(text, ACCESS)).alias("access"),
            _if_any(text, text.rlike(HEX), spans_of(text, HEX)).alias("hex"),
            _if_any(text, text.rlike(OPAQUE), spans_of(text, OPAQUE)).alias("opaque"),
        )
    )
    known = F.concat("assign", "access", "hex")
    strings = found.where(F.size("opaque") > 0).select("_row", known.alias("_known"), F.explode("opaque").alias("_o")).select(
        "_row", "_known", "_o.*"
    )
    strings = strings.where(~F.col("found").rlike("^[0-9]+$"))  # plain numbers are no secrets
    free = ~F.exists("_known", lambda k: (k["start"] < F.col("end")) & (F.col("start") < k["end"]))
    scored = materialize(
        randomness(strings.where(free).drop("_known"), "found").select(
            "_row", "start", "end", "found", _length_class(F.col("found")).alias("band"),
            F.when(F.col("score") >= LEAST_SCORE, F.least(F.floor("bits"), F.lit(MOST_BITS))).otherwise(0).cast("int").alias("step"),
        )
    )
    accepted = (
        scored.join(thresholds(scored), "band")
        .where(F.col("step") >= F.col("least"))
        .groupBy("_row")
        .agg(F.collect_list(F.struct("start", F.lit(3).alias("kind"), "end", "found")).alias("random"))
    )
    typed = "array<struct<start:int,kind:int,end:int,found:string>>"
    of_kind = lambda c, k: F.transform(c, lambda s: F.struct(s["start"], F.lit(k).alias("kind"), s["end"], s["found"])).cast(typed)
    return found.join(accepted, "_row", "left").select(
        F.col("_id").alias(id_col),
        F.array_sort(
            F.concat(*[of_kind(c, k) for k, c in enumerate(KINDS[:3])], F.coalesce(F.col("random").cast(typed), F.array().cast(typed)))
        ).alias("secrets"),
    )
