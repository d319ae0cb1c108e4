"""Ordered additive-effect rating models, fitted over a grid of shrinkage values.

The model is ``prediction = mu + b_1[k_1] + ... + b_m[k_m]``.  Effects are
fitted in order, each from the residual the earlier ones leave, and never
revisited; it is not a joint least-squares fit.  Per effect and key, with
``n`` rows and residual sum ``s``::

    rule "mean"        b = s / n               (plain fit)
    rule "sum"         b = s / (n + lambda)    (shrunken sum)
    rule "mean_shrunk" b = (s / n) / (n + lambda)

Every effect table holds one row per key with an array of effects, one per
grid value, so a whole shrinkage sweep costs one pass per effect instead of
one fit per value.  A single fit is a grid of one value.

Plan shape.  The residual sum of the first effect is the same at every grid
value, so its table also holds that sum ``s``; passes over the rows join ``s``
and ``n`` and work the effect out, and no array of it crosses a shuffle with
the rows.  The first effects (movie, user) have high-cardinality keys and
are fitted from the rows.  The rest (genre combination, release year,
rating variety) have small key domains, so after the high-cardinality
effects the rows are compacted once into cells ``(remaining keys, n, s)``;
since every later residual sum is linear in the rows, fitting on the cells
gives the same effects while the later steps touch a table of a few thousand
rows instead of the whole history.  Effect tables are written (or
checkpointed) as soon as they are fitted, which cuts the plan's lineage.

With a long grid an array per user, or per cell and task, would outgrow the
rows by far.  Then one pass (``grid_sums``) works the user effect out and
drops it user by user, and leaves sums by each remaining key apart.  With the
number of rows per cell, they determine the later effects, and the squared
error of rows that are scored in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.grid_sums import CELLS, SCORED, SQUARES, added, code_of, grid_sums

Materialize = Callable[[str, Callable[[], DataFrame]], DataFrame]

# The five effects of the rating model, in fitting order: (name, key column).
DEFAULT_EFFECTS: list[tuple[str, str]] = [
    ("movie", "movie_id"), ("user", "user_id"), ("genres", "genres"),
    ("release_year", "release_year"), ("rating_variety", "rating_variety")]

# Number of leading effects fitted from rows; the rest are fitted from cells.
DEFAULT_ROW_EFFECTS = 2

# Grid values aggregated together in one pass over the rows (kept under the
# code generator's limit of 100 fields per operator).
_CHUNK = 34
# Cell tables are small; grids up to this size are summed as columns, larger
# ones through (key, grid index) rows.  Only up to this size is an array of the
# grid written for every key of a row effect after the first.
_WIDE_LIMIT = 8


def lambda_grid(n: int = 101, step_den: int = 10) -> list[float]:
    """Shrinkage values ``i / step_den`` for i = 0..n-1 (0 to 10 by 0.1 by default)."""
    return [i / step_den for i in range(n)]


@dataclass
class EffectSpec:
    """One effect: its name, key column, shrinkage rule, and optionally a
    shrinkage value held fixed for every grid point."""
    name: str
    key: str
    rule: str = "mean"
    fixed_lambda: float | None = None


@dataclass
class FittedEffects:
    """``mu`` and, per effect, a table ``(key, n, b)`` with ``b`` an array over ``grid``."""
    mu: float
    grid: list[float]
    specs: list[EffectSpec]
    tables: list[DataFrame] = field(default_factory=list)
    n_rows: int = 0
    # cells of the low-cardinality keys with the residual sums left after all effects
    residual_cells: DataFrame | None = None
    # the same cells with the residual sums left before the last effect
    cells_before_last: DataFrame | None = None
    # number of leading effects fitted from the rows
    row_effects: int = DEFAULT_ROW_EFFECTS
    # the fitted rows (keys and ``_e0``), if the sums of a long grid were taken from them
    base: DataFrame | None = None
    # rows that were scored in the pass of the fit, and the sums of that pass
    scored: DataFrame | None = None
    sums: DataFrame | None = None


def checkpointed(_name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Default materialization: a reliable checkpoint into ``spark.checkpoint.dir``."""
    df = build()
    from marquee.session import work_root
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def plain_specs(effects: list[tuple[str, str]] = DEFAULT_EFFECTS) -> list[EffectSpec]:
    return [EffectSpec(n, k, "mean") for n, k in effects]


def regularized_specs(effects: list[tuple[str, str]] = DEFAULT_EFFECTS, last_rule: str = "mean_shrunk") -> list[EffectSpec]:
    """Shrunken sums for every effect but the last, which uses ``last_rule``.

    The default rating model divides the last effect's residual *mean* by
    (n + lambda); ``last_rule="sum"`` gives the textbook shrunken sum for all.
    """
    specs = [EffectSpec(n, k, "sum") for n, k in effects]
    specs[-1].rule = last_rule
    return specs


def _effect(rule: str, n: Column, s: Column, lam: Column) -> Column:
    if rule == "mean":
        return s / n
    if rule == "sum":
        return s / (n + lam)
    if rule == "mean_shrunk":
        return (s / n) / (n + lam)
    raise ValueError(f"unknown shrinkage rule {rule!r}")


def _lam_array(grid: list[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in grid])


def _join_array(df: DataFrame, table: DataFrame, key: str, alias: str) -> DataFrame:
    """Left join of an effect table on ``key``, null-safe (a null key is a category)."""
    t = table.select(F.col(key).alias(f"{alias}_k"), F.col("b").alias(alias))
    return df.join(t, df[key].eqNullSafe(t[f"{alias}_k"]), "left").drop(f"{alias}_k")


def _residual_at(e0: Column, effects: list[Callable[[int], Column]], i: int) -> Column:
    out = e0
    for values in effects:
        out = out - values(i)
    return out


def _chunks(size: int) -> list[range]:
    return [range(lo, min(size, lo + _CHUNK)) for lo in range(0, size, _CHUNK)]


def _join_grid(df: DataFrame, fitted: FittedEffects, j: int, idx: range) -> tuple[DataFrame, Callable[[int], Column]]:
    """``df`` with effect ``j`` joined (null-safe on its key), and its value at a grid index of ``idx``.

    The first effect joins as ``n`` and ``s``, any later one as the slice
    ``idx`` of its array.
    """
    spec, table, alias = fitted.specs[j], fitted.tables[j], f"_b{j}"
    if "s" in table.columns:
        value = F.struct("n", "s")
        at = lambda i: _effect(spec.rule, F.col(alias)["n"], F.col(alias)["s"], F.lit(
            float(fitted.grid[i] if spec.fixed_lambda is None else spec.fixed_lambda)))
    else:
        value = F.slice("b", idx.start + 1, len(idx))
        at = lambda i: F.col(alias)[i - idx.start]
    t = table.select(F.col(spec.key).alias(f"{alias}_k"), value.alias(alias))
    return df.join(t, df[spec.key].eqNullSafe(t[f"{alias}_k"]), "left").drop(f"{alias}_k"), at


def _grouped_sums(df: DataFrame, keys: list[str], e0: Column, fitted: FittedEffects) -> DataFrame:
    """Per group: ``n`` rows and ``s``, the residual sum at every grid index, as an array.

    The residual at index i is ``e0`` minus the value there of each effect fitted so far.
    Each grid index is its own ``sum``: plain expressions that stay inside
    generated code and aggregate map-side.  The grid is cut into chunks so no
    aggregation exceeds the code generator's field limit, and each chunk
    joins only its slice of the effect arrays, which keeps the joined tables
    small enough to broadcast for longer.  Chunk results are packed per key in
    one regrouping.
    """
    if not fitted.tables:  # the same sum at every grid value
        once = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(e0).alias("_s0"))
        return once.select(*keys, "n", F.array_repeat("_s0", len(fitted.grid)).alias("s"))
    parts = []
    for c, idx in enumerate(_chunks(len(fitted.grid))):
        joined, effects = df, []
        left = e0
        for j in range(len(fitted.tables)):
            joined, at = _join_grid(joined, fitted, j, idx)
            if len(fitted.grid) == 1:  # only what the effect leaves goes on to the next join
                joined, left = joined.withColumn("_left", left - at(0)).drop(f"_b{j}"), F.col("_left")
            else:
                effects.append(at)
        sums = [F.sum(_residual_at(left, effects, i)).alias(f"_s{i}") for i in idx]
        agg = joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)
        parts.append(agg.select(*keys, "n", F.lit(c).alias("_chunk"),
                                F.array(*[F.col(f"_s{i}") for i in idx]).alias("_part")))
    if len(parts) == 1:
        return parts[0].select(*keys, "n", F.col("_part").alias("s"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    packed = union.groupBy(*keys).agg(F.max("n").alias("n"),
                                      F.array_sort(F.collect_list(F.struct("_chunk", "_part"))).alias("_v"))
    return packed.select(*keys, "n", F.flatten(F.transform("_v", lambda x: x["_part"])).alias("s"))


def left_by_rows(rows: DataFrame, fitted: FittedEffects) -> DataFrame:
    """The fitted ``rows`` with ``_left``, what the two row effects (a grid of one value) leave of ``_e0``.

    The second effect is worked out again among the rows of each key, so that rows which already lie
    together by it meet no table of that effect and do not move.
    """
    own = fitted.specs[1]
    joined, at = _join_grid(rows, fitted, 0, range(1))
    joined = joined.withColumn("_left", F.col("_e0") - at(0)).drop("_b0", "_e0")
    same = Window.partitionBy(own.key)
    lam = fitted.grid[0] if own.fixed_lambda is None else own.fixed_lambda
    effect = _effect(own.rule, F.count(F.lit(1)).over(same), F.sum("_left").over(same), F.lit(float(lam)))
    return joined.withColumn("_left", F.col("_left") - effect)


def _sums_left(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("_left").alias("_s")).select(*keys, "n", F.array("_s").alias("s"))


def _cells(base: DataFrame, keys: list[str], fitted: FittedEffects) -> DataFrame:
    """The residual sums per combination of ``keys``.  Texts are shuffled with the rows as their hashes."""
    joined = {spec.key for spec in fitted.specs[:fitted.row_effects]}
    texts = [k for k in keys if base.schema[k].dataType.typeName() == "string" and k not in joined]
    rows = base.withColumns({k: F.xxhash64(k) for k in texts})
    if len(fitted.grid) == 1 and fitted.row_effects == 2:
        out = _sums_left(left_by_rows(rows, fitted), keys)
    else:
        out = _grouped_sums(rows, keys, F.col("_e0"), fitted)
    for k in texts:
        names = base.select(F.xxhash64(k).alias(k), F.col(k).alias("_text")).distinct()
        out = out.join(names, k).drop(k).withColumnRenamed("_text", k)
    return out.select(*keys, "n", "s")


def _sum_cells(cells: DataFrame, key: str, size: int) -> DataFrame:
    """Per key: total ``n`` and the element-wise sum of the cells' ``s`` arrays."""
    if size <= _WIDE_LIMIT:
        out = cells.groupBy(key).agg(F.sum("n").alias("n"), *[F.sum(F.get("s", i)).alias(f"_s{i}") for i in range(size)])
        return out.select(key, "n", F.array(*[F.col(f"_s{i}") for i in range(size)]).alias("s"))
    long = cells.select(key, "n", F.posexplode("s").alias("_pos", "_s"))
    per = long.groupBy(key, "_pos").agg(F.sum("n").alias("_n"), F.sum("_s").alias("_s"))
    packed = per.groupBy(key).agg(F.max("_n").alias("n"),
                                  F.array_sort(F.collect_list(F.struct("_pos", "_s"))).alias("_v"))
    return packed.select(key, "n", F.transform("_v", lambda x: x["_s"]).alias("s"))


def _effect_table(sums: DataFrame, spec: EffectSpec, grid: list[float]) -> DataFrame:
    lam = _lam_array(grid if spec.fixed_lambda is None else [spec.fixed_lambda] * len(grid))
    b = F.zip_with(F.col("s"), lam, lambda s, l: _effect(spec.rule, F.col("n"), s, l))
    return sums.select(spec.key, "n", b.alias("b"))


def fit_effects(rows: DataFrame, specs: list[EffectSpec], grid: list[float] | None = None,
                materialize: Materialize = checkpointed, rating: str = "rating",
                row_effects: int = DEFAULT_ROW_EFFECTS, mu: float | None = None,
                scored: DataFrame | None = None) -> FittedEffects:
    """Fit the ordered effects at every grid value.

    ``rows`` must not hold null ratings.  ``materialize(name, build)`` writes
    and reads back each effect table and the compacted cells.  The fit does not
    depend on ``scored``: with a long grid, the sums that ``sweep_rmse`` needs of
    those rows are taken in the same pass.
    """
    grid = list(grid) if grid is not None else [0.0]
    size = len(grid)
    keys = [s.key for s in specs]
    if mu is None:
        stats = rows.agg(F.avg(rating).alias("mu"), F.count(F.lit(1)).alias("n"),
                         F.count(rating).alias("n_rated")).first()
        if stats["n"] != stats["n_rated"]:
            raise ValueError("fitting rows must not hold null ratings")
        mu, n_rows = stats["mu"], stats["n"]
    else:
        n_rows = 0
    fitted = FittedEffects(mu=mu, grid=grid, specs=specs, n_rows=n_rows)
    base = rows.select(*dict.fromkeys(keys), (F.col(rating) - F.lit(mu)).alias("_e0"))
    row_effects = fitted.row_effects = min(row_effects, len(specs))
    by_sums = size > _WIDE_LIMIT and 1 <= row_effects <= 2 and row_effects < len(specs)

    for j in range(row_effects):
        spec = specs[j]
        if j == 0:
            sums = base.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"), F.sum("_e0").alias("_s0"))
            lams = grid if spec.fixed_lambda is None else [spec.fixed_lambda] * size
            # the array follows from n and s, so it is worked out when read
            b = F.transform(_lam_array(lams), lambda lam: _effect(specs[0].rule, F.col("n"), F.col("s"), lam))
            build = lambda sums=sums, spec=spec: sums.select(spec.key, "n", F.col("_s0").alias("s"))
            fitted.tables.append(materialize(f"effect_{spec.name}", build).withColumn("b", b))
            continue
        build = lambda spec=spec: _effect_table(_grouped_sums(base, [spec.key], F.col("_e0"), fitted), spec, grid)
        fitted.tables.append(build() if by_sums else materialize(f"effect_{spec.name}", build))

    if row_effects == len(specs):
        return fitted

    if by_sums:
        fitted.base = base
        return _fit_by_sums(fitted, materialize, scored, rating)

    # compact the rows into cells of the remaining keys: (keys..., n, s array)
    rest = list(dict.fromkeys(s.key for s in specs[row_effects:]))
    return fit_cells(materialize("cells", lambda: _cells(base, rest, fitted)), fitted, materialize)


def fit_cells(cells: DataFrame, fitted: FittedEffects, materialize: Materialize = checkpointed) -> FittedEffects:
    """``fitted`` with its effects after the row effects, from ``cells`` (their keys, ``n``, and the residual sums ``s``)."""
    specs, grid, size = fitted.specs, fitted.grid, len(fitted.grid)
    for j in range(fitted.row_effects, len(specs)):
        spec = specs[j]
        fitted.cells_before_last = cells
        sums = _sum_cells(cells, spec.key, size)
        table = materialize(f"effect_{spec.name}", lambda sums=sums, spec=spec: _effect_table(sums, spec, grid))
        fitted.tables.append(table)
        # subtract this effect from every cell: s -= n * b
        cells = _join_array(cells, table, spec.key, "_bj")
        cells = cells.withColumn("s", F.zip_with("s", "_bj", lambda s, b: s - F.col("n") * b)).drop("_bj")
    fitted.residual_cells = cells
    return fitted


def _rest(fitted: FittedEffects) -> list[str]:
    return [s.key for s in fitted.specs[fitted.row_effects:]]


def _with_codes(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select("*", *[code_of(df, key).alias(f"_c{i}") for i, key in enumerate(keys)])


def _pass_over(fitted: FittedEffects, cells: DataFrame, scored: DataFrame | None, rating: str, materialize: Materialize) -> DataFrame:
    """The sums of one pass over the fitted rows and, apart, over those of ``scored`` whose keys are all known."""
    keys, own = _rest(fitted), fitted.specs[fitted.row_effects - 1]
    codes = [f"_c{i}" for i in range(len(keys))]

    def sent(df: DataFrame, fits: bool) -> DataFrame:
        # a whole number stays the column it is, so that rows which lie together by it do not move
        whole = df.schema[own.key].dataType.typeName() in ("byte", "short", "integer", "long")
        df = _with_codes(df, keys).withColumn("_own", F.col(own.key) if whole else code_of(df, own.key))
        if fitted.row_effects == 1:
            df = df.withColumns({"_n": F.lit(0).cast("long"), "_s": F.lit(0.0)})
        else:
            key = fitted.specs[0].key
            t = fitted.tables[0].select(F.col(key).alias("_k"), F.col("n").alias("_n"), F.col("s").alias("_s"))
            df = df.join(t, df[key].eqNullSafe(t["_k"]))
        return df.select("_own", F.col("_e0").alias("_surplus"), F.lit(fits).alias("_fits"), "_n", "_s", *codes)

    rows = sent(fitted.base, True)
    if scored is not None:
        held = sent(scored.filter(F.col(rating).isNotNull()).withColumn("_e0", F.col(rating) - F.lit(fitted.mu)), False)
        # written, as the planner must know how small they are
        known = materialize("known_codes", lambda: cells.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.col(c).alias("code")) for i, c in enumerate(codes)])).alias("k")).select("k.*").distinct())
        for i, c in enumerate(codes):
            held = held.join(known.filter(F.col("i") == i).select(F.col("code").alias(c)), c, "left_semi")
        rows = rows.unionByName(held)
    values = lambda spec: (spec.rule, fitted.grid if spec.fixed_lambda is None else [spec.fixed_lambda] * len(fitted.grid))
    return grid_sums(rows, codes, None if fitted.row_effects == 1 else values(fitted.specs[0]), values(own))


def _fit_by_sums(fitted: FittedEffects, materialize: Materialize, scored: DataFrame | None, rating: str) -> FittedEffects:
    """The effects after the row effects, from the sums of one pass and the number of rows per cell."""
    keys = _rest(fitted)
    cells = _with_codes(materialize("cells", lambda: fitted.base.groupBy(*dict.fromkeys(keys)).agg(F.count(F.lit(1)).alias("n"))), keys)
    fitted.scored = scored
    fitted.sums = materialize("sums", lambda: _pass_over(fitted, cells, scored, rating, materialize))
    for i, key in enumerate(keys):
        spec, left = fitted.specs[fitted.row_effects + i], fitted.sums.filter(F.col("part") == i)
        for j in range(i):
            # what an earlier effect took from the rows of each key
            pairs = cells.groupBy(f"_c{j}", f"_c{i}").agg(F.sum("n").alias("_m"))
            taken = pairs.join(_coded_effect(fitted, j), f"_c{j}").select(
                F.lit(i).alias("part"), F.array(f"_c{i}").alias("codes"), F.lit(0).cast("long").alias("n"),
                F.transform("b", lambda b: -b * F.col("_m")).alias("s"))
            left = left.unionByName(taken)
        left = (added(left) if i else left).select(F.get("codes", 0).alias(f"_c{i}"), "n", "s")
        fitted.cells_before_last = left.join(cells.select(key, f"_c{i}").distinct(), f"_c{i}").select(key, "n", "s")
        fitted.tables.append(materialize(f"effect_{spec.name}", lambda: _effect_table(fitted.cells_before_last, spec, fitted.grid)))
    return fitted


def _coded_effect(fitted: FittedEffects, i: int) -> DataFrame:
    """The effect of the ``i``-th key after the row effects, by the key's code ``_c{i}``."""
    table = fitted.tables[fitted.row_effects + i]
    return table.select(code_of(table, fitted.specs[fitted.row_effects + i].key).alias(f"_c{i}"), "b")


def _rmse_by_sums(df: DataFrame, fitted: FittedEffects, truth: str) -> DataFrame:
    """The squared error at every grid value from sums: what the row effects leave, less the later effects, squared."""
    keys, sums = _rest(fitted), fitted.sums
    if df is not fitted.scored:
        cells = _with_codes(fitted.base.groupBy(*dict.fromkeys(keys)).agg(F.count(F.lit(1)).alias("n")), keys)
        sums = checkpointed("sums", lambda: _pass_over(fitted, cells, df, truth, checkpointed))
    total = [F.lit(0).alias("part"), F.array(F.lit(0).cast("long")).alias("codes")]
    parts = sums.filter(F.col("part") == SQUARES).select(*total, "n", "s")
    cells = sums.filter(F.col("part") == CELLS).select(F.col("n").alias("_m"), *[F.get("codes", i).alias(f"_c{i}") for i in range(len(keys))])
    later = None
    for i in range(len(keys)):
        effect = _coded_effect(fitted, i)
        own = sums.filter(F.col("part") == SCORED + i).select(F.get("codes", 0).alias(f"_c{i}"), "s")
        parts = parts.unionByName(own.join(effect, f"_c{i}").select(
            *total, F.lit(0).cast("long").alias("n"), F.zip_with("s", "b", lambda s, b: -2 * s * b).alias("s")))
        cells = cells.join(effect.withColumnRenamed("b", f"_b{i}"), f"_c{i}")
        later = F.col(f"_b{i}") if later is None else F.zip_with(later, f"_b{i}", lambda a, b: a + b)
    parts = parts.unionByName(cells.select(*total, F.lit(0).cast("long").alias("n"), F.transform(
        later, lambda b: b * b * F.col("_m")).alias("s")))
    error = added(parts).select(F.col("n").alias("n_scored"), F.posexplode("s").alias("lambda_idx", "_sse"))
    # without scored rows every value has a null error
    every = df.sparkSession.range(len(fitted.grid)).select(F.col("id").cast("int").alias("lambda_idx"))
    return every.join(error, "lambda_idx", "left").select(
        "lambda_idx", F.get(_lam_array(fitted.grid), F.col("lambda_idx")).alias("lambda"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"), F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / F.col("n_scored")).alias("rmse"))


def effect_at(fitted: FittedEffects, j: int, idx: int) -> DataFrame:
    """Effect ``j`` at one grid index: ``(key, n, b)`` with an array of one value."""
    spec = fitted.specs[j]
    if fitted.base is None or j != fitted.row_effects - 1 or j == 0:
        return fitted.tables[j].select(spec.key, "n", F.array(F.get("b", idx)).alias("b"))
    at = FittedEffects(fitted.mu, [fitted.grid[idx]], fitted.specs, fitted.tables[:j])
    return _effect_table(_grouped_sums(fitted.base, [spec.key], F.col("_e0"), at), spec, at.grid)


def plain_from_sweep(sweep: FittedEffects) -> FittedEffects:
    """The plain fit (every effect a residual mean) read off a sweep at lambda 0.

    With lambda 0 the shrunken sum ``s / (n + 0)`` is the plain mean, so
    the sweep's first effects at grid index 0 are the plain effects and
    their residuals are the plain residuals.  Only the last effect's rule
    differs; it is refitted as a mean from the cells the sweep left before
    its last effect, a table bounded by the low-cardinality key domains.
    """
    if not sweep.grid or sweep.grid[0] != 0.0 or sweep.cells_before_last is None:
        raise ValueError("the sweep must start at lambda 0 and fit its last effect from cells")
    if any(s.rule != "sum" or s.fixed_lambda is not None for s in sweep.specs[:-1]):
        raise ValueError("the sweep's leading effects must be unfixed shrunken sums")
    specs = [EffectSpec(s.name, s.key, "mean") for s in sweep.specs]
    tables = [effect_at(sweep, j, 0) for j in range(len(specs) - 1)]
    last = specs[-1]
    sums = sweep.cells_before_last.groupBy(last.key).agg(F.sum("n").alias("n"), F.sum(F.get("s", 0)).alias("_s0"))
    tables.append(_effect_table(sums.select(last.key, "n", F.array("_s0").alias("s")), last, [0.0]))
    return FittedEffects(mu=sweep.mu, grid=[0.0], specs=specs, tables=tables, n_rows=sweep.n_rows)


def attach_effects(df: DataFrame, fitted: FittedEffects, upto: int | None = None) -> DataFrame:
    """Left-join the first ``upto`` effect arrays as columns ``_b0, _b1, ...``."""
    upto = len(fitted.tables) if upto is None else upto
    out = df
    for i in range(upto):
        out = _join_array(out, fitted.tables[i], fitted.specs[i].key, f"_b{i}")
    return out


def prediction_at(fitted: FittedEffects, idx: int = 0, upto: int | None = None) -> Column:
    """mu plus the first ``upto`` effects at grid index ``idx``; null if any is missing."""
    upto = len(fitted.tables) if upto is None else upto
    p = F.lit(fitted.mu)
    for i in range(upto):
        p = p + F.col(f"_b{i}")[idx]
    return p


def predict(df: DataFrame, fitted: FittedEffects, idx: int = 0, out: str = "prediction") -> DataFrame:
    """Add the (unclamped) prediction at grid index ``idx``."""
    joined = attach_effects(df, fitted)
    return joined.withColumn(out, prediction_at(fitted, idx)).drop(*[f"_b{i}" for i in range(len(fitted.tables))])


def sweep_rmse(df: DataFrame, fitted: FittedEffects, truth: str = "rating") -> DataFrame:
    """RMSE over ``df`` at every grid value: (lambda_idx, lambda, n_scored, rmse).

    A row is scored when all its effects exist; then it is scored at every
    grid value.  Each grid index's mean squared error is its own aggregate;
    the grid is taken in chunks, each joining only its slice of the effect
    arrays, so the pass over the rows stays in generated code.
    """
    if fitted.base is not None:
        return _rmse_by_sums(df, fitted, truth)
    size = len(fitted.grid)
    k = len(fitted.tables)
    rows = df.filter(F.col(truth).isNotNull()).withColumn("_r", F.col(truth) - F.lit(fitted.mu))
    parts = []
    for idx in _chunks(size):
        joined, effects, known = rows, [], F.lit(True)
        for j in range(k):
            joined, at = _join_grid(joined, fitted, j, idx)
            effects.append(at)
            known = known & F.col(f"_b{j}").isNotNull()
        scored = joined.filter(known)
        mses = [F.avg(F.pow(_residual_at(F.col("_r"), effects, i), 2)).alias(f"_m{i}") for i in idx]
        agg = scored.agg(F.count(F.lit(1)).alias("n_scored"), *mses)
        parts.append(agg.select("n_scored", F.posexplode(F.array(*[F.col(f"_m{i}") for i in idx]))
                                .alias("_pos", "_mse")).withColumn("lambda_idx", F.col("_pos") + idx.start))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    lam = F.get(_lam_array(fitted.grid), F.col("lambda_idx"))
    return out.select(F.col("lambda_idx").cast("int"), lam.alias("lambda"), "n_scored",
                      F.sqrt("_mse").alias("rmse"))


def with_effect(rows: DataFrame, fitted: FittedEffects, spec: EffectSpec, materialize: Materialize = checkpointed,
                rating: str = "rating") -> FittedEffects:
    """``fitted`` (a grid of one value) plus one more effect, fitted in its own pass over the same ``rows``.

    For a key that would multiply the compacted cells, such as the time of the rating.
    """
    if fitted.row_effects == 2:
        left = left_by_rows(rows.withColumn("_e0", F.col(rating) - F.lit(fitted.mu)), fitted)
        for j in range(2, len(fitted.tables)):
            left = join_effect(left, fitted, j, "_b").withColumn("_left", F.col("_left") - F.col("_b")[0]).drop("_b")
    else:
        left = attach_effects(rows, fitted).withColumn("_left", F.col(rating) - prediction_at(fitted))
    sums = _sums_left(left, [spec.key])
    table = materialize(f"effect_{spec.name}", lambda: _effect_table(sums, spec, fitted.grid))
    return FittedEffects(fitted.mu, fitted.grid, [*fitted.specs, spec], [*fitted.tables, table], fitted.n_rows)


def with_cell_effect(fitted: FittedEffects, spec: EffectSpec, key: Column, materialize: Materialize = checkpointed) -> FittedEffects:
    """``fitted`` (a grid of one value) plus one more effect, by a ``key`` made of the keys of the cells.

    The cells hold the residual sums that the other effects leave, so the rows are not read again.
    """
    sums = fitted.residual_cells.groupBy(key.alias(spec.key)).agg(F.sum("n").alias("n"), F.array(F.sum(F.get("s", 0))).alias("s"))
    table = materialize(f"effect_{spec.name}", lambda: _effect_table(sums, spec, fitted.grid))
    return FittedEffects(fitted.mu, fitted.grid, [*fitted.specs, spec], [*fitted.tables, table], fitted.n_rows)


def step_scores(df: DataFrame, fitted: FittedEffects, truth: str = "rating", idx: int = 0,
                methods: list[str] | None = None) -> DataFrame:
    """Score the cumulative models mean, +effect1, ..., +effectK in one pass.

    One row per step: (step, method, n_scored, n_missing, rmse), where a row
    is scored at a step when its prediction there is not null.
    """
    k = len(fitted.tables)
    methods = methods or (["mean"] + [f"+{s.name}" for s in fitted.specs])
    joined = attach_effects(df, fitted)
    aggs = []
    for step in range(k + 1):
        e = F.col(truth) - prediction_at(fitted, idx, step)
        aggs += [F.count(e).alias(f"n{step}"), F.count(F.lit(1)).alias(f"t{step}"),
                 F.avg(e * e).alias(f"m{step}")]
    one = joined.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(step + 1).alias("step"), F.lit(methods[step]).alias("method"),
                              F.col(f"n{step}").alias("n_scored"),
                              (F.col(f"t{step}") - F.col(f"n{step}")).alias("n_missing"),
                              F.sqrt(F.col(f"m{step}")).alias("rmse")) for step in range(k + 1)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def effect_rows(fitted: FittedEffects, j: int, idx: int = 0) -> DataFrame:
    """Effect ``j`` as (key, n, effect) at grid index ``idx``."""
    spec = fitted.specs[j]
    return fitted.tables[j].select(spec.key, "n", F.col("b")[idx].alias("effect"))


def join_effect(df: DataFrame, fitted: FittedEffects, j: int, alias: str) -> DataFrame:
    """Left-join effect ``j``'s array as column ``alias`` (null-safe on its key)."""
    return _join_array(df, fitted.tables[j], fitted.specs[j].key, alias)
