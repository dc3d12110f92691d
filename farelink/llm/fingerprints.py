"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they stand in it. For each of
``SAMPLES`` positions a word of weight S draws r and c from Gamma(2, 1) and b
from Uniform(0, 1), all fixed by the word and the position, and takes::

    t = floor(ln S / r + b)        ln a = ln c - r (t - b + 1)

The word of least a gives the position its sample (word, t). Two texts agree
at a position with a chance equal to their generalised Jaccard similarity:
the sum over words of the lesser weight, divided by that of the greater.

Everything runs as DataFrame expressions inside the JVM. Versions of a text
are fingerprinted together, as the draws of a word serve all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 40
# Low bits of a minimum hold its sample, the high bits ln a.
_SAMPLE_BITS = 24


def _uniform(bits: Column, low: int, width: int) -> Column:
    """``width`` bits of a hash from bit ``low`` on, as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(bits, low).bitwiseAND(F.lit(2**width - 1)) + 0.5) * 2.0**-width


def _least(position: int, count: str) -> Column:
    """ln a and the sample of a word at one position, packed so that the least number wins. Null for a word that is absent."""
    one, two = F.xxhash64("word", F.lit(2 * position)), F.xxhash64("word", F.lit(2 * position + 1))
    r = -F.ln(_uniform(one, 0, 32) * _uniform(one, 32, 32))
    ln_c = F.ln(-F.ln(_uniform(two, 0, 26) * _uniform(two, 26, 26)))
    b = _uniform(two, 52, 12)
    t = F.floor(F.col(count) / r + b)
    sample = F.col("word").bitwiseXOR(t * 40503).bitwiseAND(F.lit(2**_SAMPLE_BITS - 1))
    return F.shiftleft(((ln_c - r * (t - b + 1) + 64) * 2.0**32).cast("bigint"), _SAMPLE_BITS).bitwiseOR(sample)


def fingerprints(texts: DataFrame, key: str, versions: list[str]) -> DataFrame:
    """For each ``key`` the fingerprints of the text columns ``versions``, as arrays of ``SAMPLES`` numbers.

    Words are split at ASCII white space. A text without words has null as
    its fingerprint, and a key whose texts all have none has no row. Rows
    sharing a key count as one text. Equal texts have equal fingerprints.

    ``texts`` should come partitioned by ``key``, as a sort-merge join on it
    leaves them; words are then counted without a shuffle.
    """
    tagged = F.array(*[F.struct(F.lit(i).alias("version"), F.split(v, r"[\x20\x09-\x0D]+").alias("words")) for i, v in enumerate(versions)])
    words = (texts.select(key, F.explode(tagged).alias("text")).select(key, "text.version", F.explode("text.words").alias("word"))
             .where("word <> ''").select(key, "version", F.xxhash64("word").alias("word")))
    # The logarithm of a count of 0 is null, and a minimum passes over nulls.
    counts = (words.groupBy(key, "word").agg(*[F.count_if(F.col("version") == i).alias(f"n{i}") for i in range(len(versions))])
              .select(key, "word", *[F.ln(f"n{i}").alias(f"n{i}") for i in range(len(versions))]))
    least = counts.groupBy(key).agg(*[F.min(_least(k, f"n{i}")).alias(f"m{i}_{k}") for i in range(len(versions)) for k in range(SAMPLES)])
    samples = lambda i: F.array(*[F.col(f"m{i}_{k}").bitwiseAND(F.lit(2**_SAMPLE_BITS - 1)).cast("int") for k in range(SAMPLES)])
    return least.select(key, *[F.when(F.col(f"m{i}_0").isNotNull(), samples(i)).alias(v) for i, v in enumerate(versions)])


def likeness(a: Column, b: Column) -> Column:
    """Share of positions at which two fingerprints agree: 1 for two texts without words, 0 when only one has none."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(float(SAMPLES))
    return F.when(a.isNull() | b.isNull(), (a.isNull() & b.isNull()).cast("double")).otherwise(same)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), _SAMPLE_BITS // 4, "0")), ""), F.lit(""))
