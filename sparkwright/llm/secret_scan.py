"""Secrets in texts: known patterns, and strings too random to be words.

Everything here is one Spark SQL projection: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import read_table

# Named values such as password = "..."; group 2 is the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
# Runs of base64 and identifier characters, long enough to measure.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]
LEAST_VALUE = 12
# Shannon entropy is measured in every window of so many characters.
WINDOW = 20
# Bits per character that one window must reach, by the characters of the whole string.  Random hexadecimal
# digits reach about 3.3 and random letters and digits about 4.0 of at most log2(20) = 4.3.
HEX_ENTROPY, LETTER_ENTROPY, MIXED_ENTROPY = 3.0, 3.9, 3.6
# Strings that are no secrets: words and names joined by signs, UUIDs, dates, numbers, rulers, placeholders.
ALLOWED = "|".join([
    r"^[-_/=+]*([A-Z]?[a-z]+|[A-Z]+)([-_/=+]+([A-Z]?[a-z]+|[A-Z]+))*[-_/=+]*[0-9]{0,4}$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9T:/_=+-]+Z?$",
    r"^(.)\1+$",
    r"(?i:example|sample|dummy|placeholder|xxxxxx|123456)",
])


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Every match as struct(start, kind, end, value): leftmost first, not overlapping, in characters.

    What lies between the matches has known lengths, so their sums give the positions.
    """
    matches, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, value_group))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("hit"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    placed = F.aggregate(
        F.filter(pairs, lambda p: p["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.char_length(p["gap"]) + F.char_length(p["hit"])).alias("at"),
            F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.char_length(p["gap"])).alias("start"), F.lit(kind).alias("kind"),
                (s["at"] + F.char_length(p["gap"]) + F.char_length(p["hit"])).alias("end"),
                p["value"].alias("value")))).alias("spans")),
        lambda s: s["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _most_entropy(value: Column) -> Column:
    """The highest Shannon entropy of any window of the string, in bits per character.

    One pass keeps the counts of the characters in the window: each step adds
    the character that enters and takes off the one that leaves.
    """
    slots, first = 80, ord("+")  # the candidates' characters lie between + and z
    weights = F.array(*[F.lit(0.0)], *[n * F.log2(F.lit(float(n))) for n in range(1, WINDOW + 1)])

    def entropy(counts: Column) -> Column:
        return F.log2(F.lit(float(WINDOW))) - F.aggregate(
            counts, F.lit(0.0), lambda total, n: total + F.get(weights, n)) / WINDOW

    def step(state: Column, i: Column) -> Column:
        enters = F.ascii(F.substring(value, i, F.lit(1))) - first
        leaves = F.when(i > WINDOW, F.ascii(F.substring(value, i - WINDOW, F.lit(1))) - first).otherwise(-1)
        return F.struct(
            F.transform(state["counts"], lambda n, slot: n + (slot == enters).cast("int") - (slot == leaves).cast("int"))
            .alias("counts"),
            F.when(i > WINDOW, F.greatest(state["most"], entropy(state["counts"]))).otherwise(state["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)),
                       F.struct(F.array_repeat(F.lit(0), slots).alias("counts"), F.lit(0.0).alias("most")), step,
                       lambda state: F.greatest(state["most"], entropy(state["counts"])))


def _uncovered(span: Column, covers: str) -> Column:
    """The parts of a span, at least WINDOW characters long, that none of the sorted spans ``covers`` overlaps."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    end = F.struct(span["end"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), F.lit("").alias("value"))
    hits = F.filter(covers, lambda c: (c["start"] < span["end"]) & (span["start"] < c["end"]))

    def part(at: Column, c: Column) -> Column:
        value = F.substring(span["value"], at - span["start"] + 1, c["start"] - at)
        return F.array(F.struct(at.alias("start"), span["kind"].alias("kind"), c["start"].alias("end"), value.alias("value")))

    return F.aggregate(
        F.concat(hits, F.array(end)), F.struct(span["start"].alias("at"), none.alias("parts")),
        lambda s, c: F.struct(
            F.greatest(s["at"], c["end"]).alias("at"),
            F.when(c["start"] - s["at"] >= WINDOW, F.concat(s["parts"], part(s["at"], c))).otherwise(s["parts"]).alias("parts")),
        lambda s: s["parts"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` to each row: arrays of (start, kind, end, value).

    ``docs`` holds ``text`` and any other columns, which stay.  Positions count
    characters from 0, the end is exclusive, and kinds are numbered as in
    KINDS.  Base spans are named values of 12 characters or more, access keys
    and hexadecimal runs; secret spans add strings with a window of high
    entropy that are not allow-listed.  Where such a string runs into base
    spans, each part beside them is judged on its own.  A null text has no
    spans.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.filter(_spans(text, ASSIGN, 0, 2), lambda s: F.char_length(s["value"]) >= LEAST_VALUE)

    def random(s: Column) -> Column:
        least = (F.when(s["value"].rlike("^[0-9a-fA-F]+$"), HEX_ENTROPY)
                 .when(s["value"].rlike("^[A-Za-z]+$"), LETTER_ENTROPY).otherwise(MIXED_ENTROPY))
        return _most_entropy(s["value"]) >= least

    found = docs.withColumn("base_spans", F.array_sort(F.concat(named, _spans(text, ACCESS, 1), _spans(text, HEX, 2))))
    parts = F.flatten(F.transform(_spans(text, CANDIDATE, 3), lambda s: _uncovered(s, "base_spans")))
    unknown = F.filter(parts, lambda s: ~s["value"].rlike(ALLOWED))
    return (found.withColumn("unknown", unknown)
            .withColumn("secret_spans", F.array_sort(F.concat("base_spans", F.filter("unknown", random)))).drop("unknown"))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all columns stay, ``n_chars`` follows the new text."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate("secret_spans", state, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring("text", s["at"] + 1, x["start"] - s["at"]), F.lit(mark)))
        .otherwise(s["out"]).alias("out")),
        lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.char_length("text"))))
    out = find_secrets(docs).withColumn("text", F.when(F.size("secret_spans") > 0, cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.char_length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each row of the documents table: counts by kind and the spans found."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.col("base_spans.kind")
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *count, F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
                        _listed("secret_spans").alias("spans"))
