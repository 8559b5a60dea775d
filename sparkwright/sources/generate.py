"""Seeded synthetic person documents, generated in parallel.

Every field is drawn from a hash of (seed, pid, field), so the same ``n`` and
``seed`` give the same rows however the work is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value lists of the person generator: states (AZ listed twice, so drawn twice
# as often), first names, middle initials and last names.
STATES = ["AL", "AK", "AZ", "AZ", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
          "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
          "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY"]
FIRST_NAMES = """
    Ada Bruno Chidi Dagny Elif Farid Greta Henrik Ingrid Jorge Kaito Leila Magnus Nadia Oscar Petra Quentin
    Rosa Stefan Tomoko Ulrich Vera Walter Ximena Yusuf Zora Anton Beatrix Casper Dalia Emil Freya Gustav Hilda
    Igor Jasmin Klaus Lotte Mateo Nora Otto Paloma Ravi Signe Timo
""".split()
INITIALS = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
LAST_NAMES = """
    Abbott Bergman Castellano Drummond Eriksen Fontaine Goldberg Hartmann Ibarra Jankowski Kowalczyk Lindqvist
    Moreau Nakamura Okafor Petrov Quigley Rossi Schneider Thornton Ueda Vargas Whitfield Yamamoto Zimmermann
    Ashworth Bianchi Carmichael Dvorak Ellsworth Ferrari Grimaldi Holloway Ivanova Jorgensen Keller Lombardi
    Mendoza Novak
""".split()

_SCALE = 1 << 30


def _draw(seed: int, pid: Column, field: str, *more: Column) -> Column:
    """A uniform integer in [0, 2^30) from the hash of (seed, pid, field, ...)."""
    return F.pmod(F.xxhash64(F.lit(seed), pid, F.lit(field), *more), F.lit(_SCALE))


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (u % len(values) + 1).cast("int"))


def _between(u: Column, low: int, high: int) -> Column:
    """Uniform integer in [low, high] (inclusive)."""
    return (F.lit(low) + u % (high - low + 1)).cast("int")


def generate_people(spark: SparkSession, n: int, seed: int = 3, partitions: int | None = None) -> DataFrame:
    """``n`` person documents, pid 0..n-1, with these distributions:
    ages 18-117 (birth = 2019 - age), weight 40-139, height 150-199, salary
    30,000-129,999, Binomial(8, 0.4) children for anyone over 20."""
    parts = partitions or max(spark.sparkContext.defaultParallelism, n // 1_000_000 + 1)
    pid = F.col("id")
    age = _between(_draw(seed, pid, "age"), 18, 117)
    kids = F.aggregate(
        F.sequence(F.lit(1), F.lit(8)), F.lit(0),
        lambda acc, k: acc + F.when(_draw(seed, pid, "kid", k) < F.lit(int(0.4 * _SCALE)), 1).otherwise(0))
    last = _pick(LAST_NAMES, _draw(seed, pid, "lastName"))
    base = spark.range(0, n, numPartitions=parts).select(
        pid.alias("pid"),
        _pick(FIRST_NAMES, _draw(seed, pid, "firstName")).alias("firstName"),
        _pick(INITIALS, _draw(seed, pid, "MI")).alias("MI"),
        last.alias("lastName"),
        _pick(STATES, _draw(seed, pid, "state")).alias("state"),
        age.alias("age"),
        _between(_draw(seed, pid, "weight"), 40, 139).alias("weight"),
        _between(_draw(seed, pid, "height"), 150, 199).alias("height"),
        _between(_draw(seed, pid, "salary"), 30000, 129999).alias("salary"),
        F.when(age > 20, kids).otherwise(0).cast("int").alias("numChildren"),
    )
    def child(j: Column) -> Column:
        return F.concat_ws(" ", _pick(FIRST_NAMES, _draw(seed, F.col("pid"), "childFirst", j)),
                           _pick(INITIALS, _draw(seed, F.col("pid"), "childMI", j)), F.col("lastName"))

    children = F.when(F.col("numChildren") > 0, F.transform(F.sequence(F.lit(1), F.col("numChildren")), child)) \
        .otherwise(F.array().cast("array<string>"))
    return base.select("pid", "firstName", "MI", "lastName", "state", "age",
                       (F.lit(2019) - F.col("age")).cast("int").alias("birth"), "weight", "height", "salary",
                       "numChildren", children.alias("children"))
