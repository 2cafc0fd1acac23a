"""Exact percentiles that scale: bracket each rank with a sketch, then rank
only the values inside the bracket.

Spark's exact ``percentile``/``median`` keeps a map of every distinct value of a
group in one task; for a global aggregate over a fact table (ticket ids, say)
that is every distinct value of the column in a single task.  This module gets
the same exact, linearly interpolated answer with distributed passes whose
intermediate results are bounded by the number of groups:

1. **Sketch.**  Per group, a KLL quantile sketch (DataSketches, mergeable) is
   built in two levels: per (group, salt) and then per group, where the salt is
   the map task's partition id modulo ``salts``.  No task ever merges more than
   about ``tasks / salts`` partial sketches, and each partial sketch holds a few
   thousand doubles whatever the data size.  The same pass gives the exact
   non-null count ``n``, NaN included (it ranks above every number).
2. **Bracket.**  For each wanted percentile ``p`` the ranks ``floor(h) + 1`` and
   ``ceil(h) + 1`` with ``h = (n - 1) p`` are needed.  The sketch gives two values
   that bracket those ranks with a margin of several times its rank error.  One
   counting pass tags every value below / inside / above its bracket.  A bracket
   that misses its ranks is widened; a bracket holding more than ``max_bracket``
   distinct values is narrowed by sketching only the values inside it.  Each
   round shrinks such a bracket by a factor of hundreds, so a few rounds suffice
   even for hundreds of billions of rows.  Repeats of one value don't count: a
   bracket that has closed on a single value is finished however often it
   occurs, and only unfinished brackets take part in another round.
3. **Rank.**  Values inside the final brackets are counted per distinct value
   (repeats collapse map-side), and a window over those few rows per group
   finds the two values and interpolates between them.

The per-group state is checkpointed between rounds (it is small: one row per
group and percentile), and it is broadcast into the counting passes when its
row count, checked at run time, is below ``BROADCAST_STATE_ROWS``.  Usually the
first brackets are small enough that counting and ranking share one pass, so
the input is read twice: once for the sketches and once to rank.  No copy of the
input is kept between the passes.

``column_percentiles`` does the same for whole columns.  There are few of them, so
their brackets are constants in the aggregations, which take all columns of a row
at once; only values inside a last bracket become rows of their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.columns import join_on_keys, qcol
from skyfold.session import checkpoint

# KLL sketch size parameter (a sketch holds about 3k doubles).  Every map task
# ships one sketch per group, so k sets the shuffle volume.  For exact results
# the sketch only places the brackets (a coarser sketch means a wider bracket,
# or one more narrowing round); for estimates its error is the result's error.
DEFAULT_K = 512
ESTIMATE_K = 2048
# Second-level merge fan-in: partial sketches are merged per (group, task id % salts).
DEFAULT_SALTS = 256
# A bracket holding at most this many distinct values is ranked directly.
DEFAULT_MAX_BRACKET = 1_000_000
# Per-group state up to this many rows is broadcast into the counting passes.
BROADCAST_STATE_ROWS = 100_000


def kll_rank_error(k: int) -> float:
    """Normalised rank error of a KLL sketch with parameter ``k`` (99% confidence)."""
    return 2.296 / k ** 0.9723


def _sketch(data: DataFrame, keys: Sequence[str], k: int, salts: int) -> DataFrame:
    """Per group of ``keys``: a merged KLL sketch of ``_v`` built in two levels, and the count ``_n`` of values."""
    salt = (F.spark_partition_id() % F.lit(salts)).alias("_salt")
    partial = data.groupBy(*keys, salt).agg(F.kll_sketch_agg_double("_v", k).alias("_sk"), F.count("_v").alias("_n"))
    return partial.groupBy(*keys).agg(F.kll_merge_agg_double("_sk", k).alias("_sk"), F.sum("_n").alias("_n"))


def _with_state(data: DataFrame, state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join every value to the bracket state of its group (broadcast when small)."""
    small = state.count() <= BROADCAST_STATE_ROWS
    return join_on_keys(data, state, list(keys), broadcast_right=small)


def _side(lo: str = "_lo", hi: str = "_hi") -> Column:
    v = F.col("_v")
    return F.when(v < F.col(lo), F.lit(-1)).when(v > F.col(hi), F.lit(1)).otherwise(F.lit(0))


def _quantiles(sketch: Column, ranks: Sequence[float]) -> Column:
    """The sketch's values at normalised ranks; null for a sketch without numbers (a group of NaN alone)."""
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, ranks))))


def _bounds(sketch: Column, low_rank: Column, high_rank: Column, grid: int) -> tuple[Column, Column]:
    """Values bracketing two normalised ranks, read from the sketch on a fixed rank grid.

    The sketch answers only constant ranks, so it is read once at ranks
    ``i / grid`` and the grid points just outside ``[low_rank, high_rank]`` are
    taken; the ends of the grid stand for the whole range, up to NaN, which
    sorts last.
    """
    qs = _quantiles(sketch, [i / grid for i in range(grid + 1)])
    lo_i = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), low_rank)) * grid).cast("int")
    hi_i = F.ceil(F.greatest(F.lit(0.0), F.least(F.lit(1.0), high_rank)) * grid).cast("int")
    lo = F.when(lo_i <= 0, F.lit(float("-inf"))).otherwise(F.element_at(qs, lo_i + 1))
    hi = F.when(hi_i >= grid, F.lit(float("nan"))).otherwise(F.element_at(qs, hi_i + 1))
    return lo, hi


def _grid(k: int) -> int:
    """Rank grid fine enough that one step is at most the bracket margin."""
    return int(1.0 / (3.0 * kll_rank_error(k))) + 1


def percentile_summary(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    *,
    extra: Mapping[str, Column] | None = None,
    exact: bool = True,
    k: int | None = None,
    salts: int = DEFAULT_SALTS,
    max_bracket: int = DEFAULT_MAX_BRACKET,
) -> DataFrame:
    """Per group of ``keys``: the ``extra`` aggregates and the named percentiles of ``value``.

    Percentiles ignore nulls, interpolate linearly between neighbouring values
    (as Spark's ``percentile`` does) and are null for a group without values.
    With ``exact=False`` they are read from the sketch (rank error about
    ``kll_rank_error(k)``, k defaulting to ``ESTIMATE_K``) in a single pass.
    """
    k = k or (DEFAULT_K if exact else ESTIMATE_K)
    keys = list(keys)
    extra = dict(extra or {})
    names = list(probs)
    ps = [float(probs[n]) for n in names]
    base = values.withColumn("_g", F.lit(0)) if not keys else values
    gkeys = keys or ["_g"]
    data = base.select(*gkeys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if extra:
        groups = base.groupBy(*gkeys).agg(*[c.alias(n) for n, c in extra.items()])
    else:
        groups = base.select(*gkeys).distinct()
    sketches = checkpoint(_sketch(data, gkeys, k, salts))
    if not exact:
        q = _quantiles(F.col("_sk"), ps)
        found = sketches.select(*gkeys, *[q[i].alias(n) for i, n in enumerate(names)])
    else:
        found = _exact(data, sketches, gkeys, names, ps, k, max_bracket)
    out = join_on_keys(groups, found, gkeys, "left").select(*gkeys, *extra, *names)
    return checkpoint(out.drop("_g") if not keys else out)


def _exact(
    data: DataFrame,
    sketches: DataFrame,
    keys: list[str],
    names: list[str],
    ps: list[float],
    k: int,
    max_bracket: int,
) -> DataFrame:
    margin = 3.0 * kll_rank_error(k)
    per_prob = F.explode(F.array(*[F.struct(F.lit(i).alias("_p"), F.lit(p).alias("_pr")) for i, p in enumerate(ps)]))
    start = sketches.select(*keys, "_n", "_sk", per_prob.alias("_x")).select(*keys, "_n", "_sk", "_x.*")
    h = (F.col("_n") - 1).cast("double") * F.col("_pr")
    start = start.withColumns({"_r1": F.floor(h).cast("bigint") + 1, "_r2": F.ceil(h).cast("bigint") + 1, "_frac": h - F.floor(h)})
    # The sketch holds numbers only, so ranks are taken relative to their count.
    numbers = F.greatest(F.kll_sketch_get_n_double("_sk") - 1, F.lit(1)).cast("double")
    low, high = (F.col("_r1") - 1) / numbers - margin, (F.col("_r2") - 1) / numbers + margin
    grid = _grid(k)
    lo, hi = _bounds(F.col("_sk"), low, high, grid)
    # Values expected inside the bracket: its rank width plus the sketch error on both sides.
    expected = (F.ceil(F.least(F.lit(1.0), high) * grid) - F.floor(F.greatest(F.lit(0.0), low) * grid)) / grid + 2 * kll_rank_error(k)
    # Derived from the checkpointed sketches, so cheap to recompute: not checkpointed.
    state = start.withColumns({"_lo": lo, "_hi": hi, "_m": F.lit(margin), "_expect": expected * F.col("_n")}).drop("_sk", "_pr")
    pk = [*keys, "_p"]

    # Usual case: every bracket is expected to be small, so counting and ranking
    # share one pass; the check on its (small) result only rarely sends a
    # bracket through the refinement rounds below.
    if state.where(F.col("_expect") > max_bracket).isEmpty():
        counted = checkpoint(_counted(data, state, keys))
        if _missed(counted, keys).isEmpty():
            return _rank_counted(counted, keys, names)

    finished = []
    while True:
        inside = F.when(_side() == 0, F.col("_v"))
        counts = _with_state(data, state.select(*pk, "_lo", "_hi"), keys).groupBy(*pk).agg(
            F.count_if(_side() < 0).alias("_below"), F.count(inside).alias("_in"), F.approx_count_distinct(inside).alias("_distinct")
        )
        checked = join_on_keys(state, counts, pk, "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("_below", "_in", "_distinct")})
        hit = (F.col("_below") < F.col("_r1")) & (F.col("_below") + F.col("_in") >= F.col("_r2"))
        checked = checkpoint(checked.withColumns({"_hit": hit, "_big": hit & (F.col("_distinct") > max_bracket) & (F.col("_m") >= 0)}))
        open_ = F.col("_big") | ~F.col("_hit")
        finished.append(checked.where(~open_).select(*pk, "_r1", "_r2", "_frac", "_lo", "_hi"))
        if checked.where(open_).isEmpty():
            break
        state = _next_brackets(data, sketches, checked.where(open_), keys, k)
    done = finished[0]
    for more in finished[1:]:
        done = done.unionByName(more)
    return _rank_counted(_counted(data, done, keys), keys, names)


def _next_brackets(data: DataFrame, sketches: DataFrame, checked: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Widen the brackets that missed, narrow the ones holding too many distinct values."""
    pk = [*keys, "_p"]
    margin = 3.0 * kll_rank_error(k)
    # Missed: widen ten-fold around the target on the whole-group sketch.
    missed = join_on_keys(checked.where(~F.col("_hit")), sketches.drop("_n"), keys)
    numbers = F.greatest(F.kll_sketch_get_n_double("_sk") - 1, F.lit(1)).cast("double")
    wide_m = F.col("_m") * 10
    lo, hi = _bounds(F.col("_sk"), (F.col("_r1") - 1) / numbers - wide_m, (F.col("_r2") - 1) / numbers + wide_m, _grid(k))
    widened = missed.withColumns({"_lo": lo, "_hi": hi, "_m": wide_m}).drop("_sk")
    # Too big: sketch only the values inside each bracket and bracket the sub-ranks.
    big = checked.where(F.col("_big"))
    inside = _with_state(data, big.select(*pk, "_lo", "_hi"), keys).where(_side() == 0)
    narrowed = join_on_keys(big, _sketch(inside.select(*pk, "_v"), pk, k, DEFAULT_SALTS).drop("_n"), pk)
    numbers = F.greatest(F.kll_sketch_get_n_double("_sk") - 1, F.lit(1)).cast("double")
    lo, hi = _bounds(
        F.col("_sk"), (F.col("_r1") - F.col("_below") - 1) / numbers - margin, (F.col("_r2") - F.col("_below") - 1) / numbers + margin, _grid(k)
    )
    # The new bracket lies inside the old one, so keep the old bounds where the sketch is open-ended.
    # A sketch so coarse that its margin covers everything can't narrow it: a margin of -1 says to rank it as it is.
    new_lo, new_hi = F.greatest(lo, F.col("_lo")), F.least(hi, F.col("_hi"))
    same = new_lo.eqNullSafe(F.col("_lo")) & new_hi.eqNullSafe(F.col("_hi"))
    narrowed = narrowed.withColumns({"_lo": new_lo, "_hi": new_hi, "_m": F.when(same, F.lit(-1.0)).otherwise(F.lit(margin))}).drop("_sk")
    cols = [*pk, "_n", "_r1", "_r2", "_frac", "_lo", "_hi", "_m"]
    return checkpoint(widened.select(*cols).unionByName(narrowed.select(*cols)))


def _counted(data: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """Per (group, percentile): the counts below and above the bracket and each
    distinct value inside it with its count."""
    pk = [*keys, "_p"]
    tagged = _with_state(data, state.select(*pk, "_r1", "_r2", "_frac", "_lo", "_hi"), keys).withColumn("_s", _side())
    return tagged.groupBy(*pk, "_r1", "_r2", "_frac", "_s", F.when(F.col("_s") == 0, F.col("_v")).alias("_x")).agg(
        F.count(F.lit(1)).alias("_c")
    )


def _missed(counted: DataFrame, keys: list[str]) -> DataFrame:
    """(group, percentile) pairs whose target ranks fall outside their bracket."""
    per = counted.groupBy(*keys, "_p", "_r1", "_r2").agg(
        F.sum(F.when(F.col("_s") < 0, F.col("_c")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_s") == 0, F.col("_c")).otherwise(0)).alias("_in"),
    )
    hit = (F.col("_below") < F.col("_r1")) & (F.col("_below") + F.col("_in") >= F.col("_r2"))
    return per.where(~hit)


def _rank_counted(counted: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Values at the target ranks from ``_counted`` rows, interpolated, as named columns."""
    pk = [*keys, "_p"]
    w = Window.partitionBy(*pk).orderBy("_s", "_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_cum", F.sum("_c").over(w))

    def pick(rank: str) -> Column:
        # The smallest value whose cumulative count reaches the rank.
        return F.min_by(F.col("_x"), F.when(F.col("_cum") >= F.col(rank), F.col("_cum")))

    picked = ranked.groupBy(*pk, "_frac").agg(pick("_r1").alias("_a"), pick("_r2").alias("_b"))
    q = F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a"))
    return picked.groupBy(*keys).agg(*[F.max(F.when(F.col("_p") == i, q)).alias(n) for i, n in enumerate(names)])


def exact_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    **kwargs,
) -> DataFrame:
    """Long form of ``percentile_summary``: ``keys..., _p (index into probs), _q``."""
    names = {f"_q{i}": p for i, p in enumerate(probs)}
    wide = percentile_summary(values, keys, value, names, **kwargs)
    arr = F.array(*[F.struct(F.lit(i).alias("_p"), F.col(n).alias("_q")) for i, n in enumerate(names)])
    return wide.select(*keys, F.explode(arr).alias("_x")).select(*keys, "_x._p", "_x._q").where(F.col("_q").isNotNull())


# --- percentiles of whole columns -------------------------------------------------

class Bracket(NamedTuple):
    """The values of a column from ``low`` to ``high``; None stands for an open end, which includes NaN above."""

    table: str
    column: str
    low: float | None = None
    high: float | None = None

    def value(self) -> Column:
        return qcol(self.column).cast("double")

    def inside(self) -> Column:
        """The column's value where it lies inside, else null."""
        v = self.value()
        above = F.lit(True) if self.low is None else v >= self.low
        return F.when(above & (F.lit(True) if self.high is None else v <= self.high), v)

    def below(self) -> Column:
        return F.lit(False) if self.low is None else self.value() < self.low


class Filled(NamedTuple):
    """How many values lie below a bracket and inside it, how many of these are numbers, and their quantiles on a grid of ranks."""

    below: int
    inside: int
    numbers: int
    quantiles: list[float] | None


def _fill(tables: Mapping[str, DataFrame], brackets: Sequence[Bracket], ranks: Sequence[float], k: int, salts: int) -> dict[Bracket, Filled]:
    """Count and sketch the values of all ``brackets`` with one pass over each table."""
    parts = []
    for name, df in tables.items():
        mine = [(i, b) for i, b in enumerate(brackets) if b.table == name]
        if not mine:
            continue
        partial = df.groupBy((F.spark_partition_id() % F.lit(salts)).alias("_salt")).agg(*[agg for i, b in mine for agg in (
            F.count_if(b.below()).alias(f"_b{i}"), F.count(b.inside()).alias(f"_n{i}"), F.kll_sketch_agg_double(b.inside(), k).alias(f"_s{i}"))])
        merged = partial.agg(*[agg for i, _ in mine for agg in (
            F.sum(f"_b{i}").alias(f"_b{i}"), F.sum(f"_n{i}").alias(f"_n{i}"), F.kll_merge_agg_double(f"_s{i}", k).alias(f"_s{i}"))])
        parts.append(merged.select(F.explode(F.array(*[F.struct(
            F.lit(i).alias("i"), F.coalesce(f"_b{i}", F.lit(0)).alias("below"), F.coalesce(f"_n{i}", F.lit(0)).alias("inside"),
            F.coalesce(F.kll_sketch_get_n_double(f"_s{i}"), F.lit(0)).alias("numbers"), _quantiles(F.col(f"_s{i}"), ranks).alias("quantiles"),
        ) for i, _ in mine])).alias("r")).select("r.*"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # One row for each bracket, of which a column has one for each percentile.
    return {brackets[row.i]: Filled(*row[1:]) for row in rows.collect()}


def _narrowed(bracket: Bracket, filled: Filled, first: int, last: int, margin: float) -> Bracket:
    """The part of ``bracket`` that should hold the column's values of ranks ``first`` to ``last``, with a margin of ranks on both sides."""
    if not filled.quantiles:
        return bracket
    grid, numbers = len(filled.quantiles) - 1, max(filled.numbers - 1, 1)
    low = math.floor(min(max((first - filled.below - 1) / numbers - margin, 0), 1) * grid)
    high = math.ceil(min((last - filled.below - 1) / numbers + margin, 1) * grid)
    return bracket._replace(low=filled.quantiles[low] if low > 0 else bracket.low, high=filled.quantiles[high] if high < grid else bracket.high)


def column_percentiles(
    tables: Mapping[str, DataFrame],
    probs: Mapping[str, float],
    *,
    extra: Mapping[str, Callable[[Column], Column]],
    exact: bool = True,
    k: int | None = None,
    salts: int = DEFAULT_SALTS,
    max_bracket: int = DEFAULT_MAX_BRACKET // 2,
) -> DataFrame:
    """Per column of every table: table, column, the ``extra`` aggregates of its values as double and the named percentiles.

    Percentiles are those of ``percentile_summary``.  All columns must be numeric.
    """
    k = k or ESTIMATE_K // (2 if exact else 1)
    spark = next(iter(tables.values())).sparkSession
    columns = [Bracket(name, column) for name, df in tables.items() for column in df.columns]
    summaries = [tables[name].agg(*[make(b.value()).alias(f"_{i}_{n}") for i, b in enumerate(columns) if b.table == name for n, make in extra.items()]).select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("table"), F.lit(b.column).alias("column"), *[F.col(f"_{i}_{n}").alias(n) for n in extra])
                            for i, b in enumerate(columns) if b.table == name])).alias("r")).select("r.*") for name in tables]
    groups = summaries[0]
    for part in summaries[1:]:
        groups = groups.unionByName(part)

    grid = _grid(k)
    ranks = [i / grid for i in range(grid + 1)] if exact else list(probs.values())
    filled = _fill(tables, columns, ranks, k, salts)
    if exact:
        found = _ranked_columns(tables, columns, filled, ranks, probs, k, salts, max_bracket)
    else:
        rows = [(b.table, b.column, *(filled[b].quantiles or [None] * len(probs))) for b in columns]
        found = spark.createDataFrame(rows, ", ".join(["table string, column string", *(f"`{n}` double" for n in probs)]))
    return checkpoint(join_on_keys(groups, found, ["table", "column"], "left").select("table", "column", *extra, *probs))


def _ranked_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[Bracket], filled: dict[Bracket, Filled], ranks: Sequence[float],
    probs: Mapping[str, float], k: int, salts: int, max_bracket: int,
) -> DataFrame:
    """Narrow the bracket of every percentile until few values are inside, then rank these."""
    least = 3.0 * kll_rank_error(k)
    wanted, at, margins = {}, {}, {}
    for column in columns:
        for p, prob in enumerate(probs.values()):
            h = (filled[column].inside - 1) * float(prob)
            if h >= 0:
                key = (column, p)
                wanted[key], at[key], margins[key] = (math.floor(h) + 1, math.ceil(h) + 1, h - math.floor(h)), column, least
    while True:
        tried = {}
        for key, bracket in at.items():
            if filled[bracket].inside > max_bracket:
                smaller = _narrowed(bracket, filled[bracket], *wanted[key][:2], margins[key])
                if smaller != bracket:
                    tried[key] = smaller
        if not tried:
            break
        if new := sorted(set(tried.values()) - set(filled), key=str):
            filled |= _fill(tables, new, ranks, k, salts)
        for key, bracket in tried.items():
            first, last, _ = wanted[key]
            if filled[bracket].below < first and filled[bracket].below + filled[bracket].inside >= last:
                at[key], margins[key] = bracket, least
            else:
                margins[key] *= 10
    spark = next(iter(tables.values())).sparkSession
    final = sorted(set(at.values()), key=str)
    places = [(b.table, b.column, p, final.index(at[b, p]), first - filled[at[b, p]].below, last - filled[at[b, p]].below, part) for (b, p), (first, last, part) in wanted.items()]
    state = spark.createDataFrame(places, "table string, column string, _p int, _i int, _r1 long, _r2 long, _frac double")
    counted = spark.createDataFrame([], "_i int, _x double, _c long")
    for name, df in tables.items():
        inside = [F.when(b.inside().isNotNull(), F.struct(F.lit(i).alias("_i"), b.inside().alias("_x"))) for i, b in enumerate(final) if b.table == name]
        if inside:
            rows = df.select(F.explode(F.array(*inside)).alias("_v")).where("_v is not null").select("_v.*")
            counted = counted.unionByName(rows.groupBy("_i", "_x").agg(F.count(F.lit(1)).alias("_c")))
    return _rank_counted(counted.join(F.broadcast(state), "_i").withColumn("_s", F.lit(0)), ["table", "column"], list(probs))
