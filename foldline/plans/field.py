"""Ball game plays: formations, controlled areas and scores of yardage forecasts.

Positions are turned so that the offense always runs towards larger x.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.operators.forecasts import accumulate, fit_leaf_forecast, forecast_cdf, value_shares
from foldline.operators.geometry import controlled_area
from foldline.operators.metrics import crps, forecast_crps
from foldline.operators.models import save_models
from foldline.operators.raster import add_neighbors, label_regions
from foldline.operators.splits import deal_groups
from foldline.session import work_path
from foldline.sources.sinks import stage_table, write_and_reload
from foldline.sources.tables import read_table

LENGTH, WIDTH = 120.0, 53.3


def finite_positions(df: DataFrame) -> DataFrame:
    """Each player of a play once, without those whose place is not a finite number."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in "xy"]
    return df.dropDuplicates(["play_id", "player_id"]).filter(finite[0] & finite[1])


def single_rusher(p: DataFrame) -> DataFrame:
    """``play_id, r_x, r_y, r_player_id`` of the plays with exactly one rusher."""
    found = p.filter("is_rusher").groupBy("play_id").agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(f"r_{c}") for c in ("x", "y", "player_id")])
    return found.filter("_n = 1").drop("_n")


def positions(spark: SparkSession, d: str) -> DataFrame:
    """Each player of a play once, with a finite position seen in the direction of play."""
    seen = finite_positions(read_table(spark, d, "play_positions"))
    plays = read_table(spark, d, "plays", ["play_id", "to_left", "yard_line"]).dropDuplicates(["play_id"])
    return (seen.join(plays, "play_id")
                .withColumn("x", F.when(F.col("to_left"), F.lit(LENGTH) - F.col("x")).otherwise(F.col("x")))
                .withColumn("y", F.when(F.col("to_left"), F.lit(WIDTH) - F.col("y")).otherwise(F.col("y"))))


def rush_play_features(spark: SparkSession, d: str) -> DataFrame:
    """One row per play with a single rusher: both formations, the room around the rusher, time to a tackle."""
    p = positions(spark, d)
    p = p.join(single_rusher(p), "play_id").withColumn("away", F.hypot(F.col("x") - F.col("r_x"), F.col("y") - F.col("r_y")))
    sides = {"defense": ~F.col("on_offense"), "offense": F.col("on_offense")}
    aggs = []
    for side, on in sides.items():
        x, y = F.when(on, F.col("x")), F.when(on, F.col("y"))
        aggs += [F.avg(x).alias(f"{side}_mean_x"), F.avg(y).alias(f"{side}_mean_y"), F.stddev_samp(x).alias(f"{side}_std_x"),
                 F.stddev_samp(y).alias(f"{side}_std_y"), (F.max(x) - F.min(x)).alias(f"{side}_spread_x")]
    can_run = (F.col("speed") > 0) & (F.col("speed") < float("inf"))
    g = p.groupBy("play_id").agg(
        F.first("r_x").alias("r_x"), F.first("r_y").alias("r_y"), F.first("yard_line").alias("yard_line"), *aggs,
        F.min(F.when(sides["defense"], F.col("away"))).alias("nearest_defender"),
        F.min(F.when(sides["offense"] & (F.col("player_id") != F.col("r_player_id")), F.col("away"))).alias("nearest_teammate"),
        F.min(F.when(sides["defense"] & can_run, F.col("away") / F.col("speed"))).alias("min_tackle_time"))

    def described(side: str) -> list:
        middle = F.hypot(F.col("r_x") - F.col(f"{side}_mean_x"), F.col("r_y") - F.col(f"{side}_mean_y"))
        return [*(f"{side}_{v}" for v in ("mean_x", "mean_y", "std_x", "std_y", "spread_x")), middle.alias(f"{side}_distance")]

    out = g.select("play_id", (F.col("r_x") - (F.col("yard_line") + 10)).alias("rusher_to_line"), *described("defense"),
                   *described("offense"), "nearest_defender", "nearest_teammate", "min_tackle_time")
    return write_and_reload(spark, out, work_path(spark, "rush_play_features"), cluster_by=["play_id"])


RUSH_PLAY_FEATURES_SQL = """
with p as (select * from play_positions qualify row_number() over (partition by play_id, player_id) = 1),
q as (select play_id, player_id, on_offense, is_rusher, speed, yard_line, case when to_left then 120 - x::double else x end x,
        case when to_left then 53.3::double - y else y end y
      from p join plays using (play_id) where isfinite(x) and isfinite(y)),
r as (select play_id, min(x) rx, min(y) ry, min(player_id) rid from q where is_rusher group by 1 having count(*) = 1),
w as (select q.*, rx, ry, rid, sqrt((x - rx) ^ 2 + (y - ry) ^ 2) away from q join r using (play_id)),
g as (select play_id, min(rx) rx, min(ry) ry, min(yard_line) yard_line,
  avg(x) filter (not on_offense) dx, avg(y) filter (not on_offense) dy,
  stddev_samp(x) filter (not on_offense) dsx, stddev_samp(y) filter (not on_offense) dsy,
  max(x) filter (not on_offense) - min(x) filter (not on_offense) dr,
  avg(x) filter (on_offense) ox, avg(y) filter (on_offense) oy,
  stddev_samp(x) filter (on_offense) osx, stddev_samp(y) filter (on_offense) osy,
  max(x) filter (on_offense) - min(x) filter (on_offense) orr,
  min(away) filter (not on_offense) nd, min(away) filter (on_offense and player_id <> rid) nt,
  min(away / speed) filter (not on_offense and speed > 0 and isfinite(speed)) tt from w group by 1)
select play_id, rx - (yard_line + 10) rusher_to_line, dx defense_mean_x, dy defense_mean_y, dsx defense_std_x, dsy defense_std_y,
  dr defense_spread_x, sqrt((rx - dx) ^ 2 + (ry - dy) ^ 2) defense_distance, ox offense_mean_x, oy offense_mean_y,
  osx offense_std_x, osy offense_std_y, orr offense_spread_x, sqrt((rx - ox) ^ 2 + (ry - oy) ^ 2) offense_distance,
  nd nearest_defender, nt nearest_teammate, tt min_tackle_time from g
"""


def player_controlled_area(spark: SparkSession, d: str) -> DataFrame:
    """Area of the field nearer to each player than to any other, in square yards; null where it has no bound."""
    area = controlled_area(positions(spark, d), "play_id", "player_id", "x", "y")
    return area.select(F.col("frame").cast("long").alias("play_id"), F.col("member").cast("long").alias("player_id"), "area")


def yardage_crps(spark: SparkSession, d: str) -> DataFrame:
    """For each model, the mean ranked probability score of its yardage forecasts and how many it made."""
    made = read_table(spark, d, "yardage_forecasts").dropDuplicates(["play_id", "model"]).filter(F.col("probs").isNotNull())
    plays = read_table(spark, d, "plays", ["play_id", "yards"]).dropDuplicates(["play_id"])
    scored = made.join(plays, "play_id").withColumn("crps", forecast_crps("probs", "yards", -99))
    return scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg("crps").alias("crps"))


YARDAGE_CRPS_SQL = """
with f as (select distinct play_id, model, probs from yardage_forecasts where probs is not null),
b as (select play_id, model, yards, generate_subscripts(probs, 1) i, unnest(probs) p from f join plays using (play_id)),
c as (select *, least(sum(p) over (partition by play_id, model order by i), 1) cdf from b)
select model, count(distinct play_id) n, avg((cdf - (i - 100 >= yards)::int) ^ 2) crps from c group by 1
"""


def yardage_distribution_model(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    """Each play's forecast distribution of yards gained, from models that never saw its game.

    ``cdf`` holds the probability of at most -99, -98, ... 99 yards. The fold models and their
    leaves are saved for new plays; the mean ranked probability score is written beside them,
    with that of a forecast that gives every play the yards of the other folds.
    """
    plays = read_table(spark, d, "plays").dropDuplicates(["play_id"]).withColumn("to_left", F.col("to_left").cast("int"))
    rows = rush_play_features(spark, d).join(plays, "play_id")
    features = [c for c in rows.columns if c not in ("play_id", "game_id", "yards")]
    reach = F.least(F.lit(199), F.lit(199) - F.col("yard_line"))  # place of 100 - yard_line yards
    rows = stage_table(deal_groups(rows, "game_id", k).withColumn("last", reach), "plays")
    base, parts = work_path(spark, "yardage_distribution_model"), []
    for fold in sorted(r[0] for r in rows.select("fold").distinct().collect()):
        model = fit_leaf_forecast(rows.filter(F.col("fold") != fold), features, "yards", -99, 199)
        save_models({fold: model.model}, f"{base}/models")
        leaves = write_and_reload(spark, model.leaves, f"{base}/leaves/fold={fold}")
        parts.append(forecast_cdf(model._replace(leaves=leaves), rows.filter(F.col("fold") == fold), "play_id", features, "last"))
    out = write_and_reload(spark, reduce(DataFrame.unionByName, parts).join(rows.select("play_id", "game_id", "fold", "yards"), "play_id"), f"{base}/oof")
    counted = rows.groupBy("fold", "yards").agg(F.count("*").alias("n"))
    others = counted.join(counted.select(F.col("fold").alias("for_fold")).distinct(), F.col("fold") != F.col("for_fold"))
    constant = value_shares(others.groupBy("for_fold", "yards").agg(F.sum("n").alias("n")), ["for_fold"], "yards", -99, 199)
    constant = constant.join(rows.select(F.col("fold").alias("for_fold"), "yards"), "for_fold")
    report = crps(out, "yards", "cdf").crossJoin(constant.agg(F.avg(forecast_crps("share", "yards", -99)).alias("constant_crps")))
    write_and_reload(spark, report, f"{base}/report")
    return out.select("play_id", "game_id", "fold", "cdf")


def play_pitch_control(spark: SparkSession, d: str) -> DataFrame:
    """How strongly each side controls the rusher's spot.

    A player reaches further along its heading the faster it runs; its influence at
    the rusher falls off with the distance. The influence of every player is written.
    """
    p = finite_positions(read_table(spark, d, "play_positions"))
    p = p.join(single_rusher(p), "play_id")
    dx, dy, v, h = F.col("r_x") - F.col("x"), F.col("r_y") - F.col("y"), F.col("speed"), F.radians("heading")
    away = F.hypot(dx, dy)
    along, across = dx * F.sin(h) + dy * F.cos(h), dx * F.cos(h) - dy * F.sin(h)
    reach = F.when(away >= 15, 10.0).otherwise(4 + away ** 3 / 560)
    gain = (v / 13) ** 2
    bell = F.exp((v * along - along ** 2) / (2 * (reach * (1 + gain)) ** 2) - across ** 2 / (2 * (reach * (1 - gain)) ** 2))
    moves = F.col("heading").isNotNull() & ~F.isnan("heading") & (F.abs("heading") < float("inf")) & (v >= 0) & (v < 13)
    influence = F.when(F.col("is_rusher"), 1.0).when(moves, bell).otherwise(0.0)
    players = write_and_reload(spark, p.select("play_id", "player_id", "on_offense", influence.alias("influence")),
                               f"{work_path(spark, 'play_pitch_control')}/players", cluster_by=["play_id"])
    side = lambda on: F.coalesce(F.sum(F.when(F.col("on_offense") == on, F.col("influence"))), F.lit(0.0))
    sums = players.groupBy("play_id").agg(side(True).alias("offense"), side(False).alias("defense"))
    return sums.withColumn("control", 1 / (1 + F.exp(F.col("defense") - F.col("offense"))))


PLAY_PITCH_CONTROL_SQL = """
with q as (select * from play_positions where isfinite(x) and isfinite(y) qualify row_number() over (partition by play_id, player_id) = 1),
r as (select play_id, min(x) rx, min(y) ry from q where is_rusher group by 1 having count(*) = 1),
w as (select q.*, rx - x dx, ry - y dy, sqrt((rx - x) ^ 2 + (ry - y) ^ 2) away, radians(heading) h, (speed / 13) ^ 2 s from q join r using (play_id)),
l as (select *, dx * sin(h) + dy * cos(h) a, dx * cos(h) - dy * sin(h) b, case when away >= 15 then 10 else 4 + away ^ 3 / 560 end r
      from w where is_rusher or (isfinite(heading) and speed >= 0 and speed < 13)),
i as (select play_id, on_offense, case when is_rusher then 1
        else exp((speed * a - a ^ 2) / (2 * (r * (1 + s)) ^ 2) - b ^ 2 / (2 * (r * (1 - s)) ^ 2)) end f from l),
g as (select play_id, coalesce(sum(f) filter (on_offense), 0)::double offense, coalesce(sum(f) filter (not on_offense), 0)::double defense from i group by 1)
select *, 1 / (1 + exp(defense - offense)) control from g
"""


def heat_map(positions: DataFrame, cells_per_yard: int = 4, tile: int = 256) -> DataFrame:
    """Positions in each cell, its neighbours' and the connected regions of cells above the mean."""
    columns, rows = int(LENGTH * cells_per_yard), int(WIDTH * cells_per_yard) + 1
    at = lambda c: F.floor(F.col(c) * cells_per_yard).cast("int")
    inside = positions.filter((F.col("x") >= 0) & (F.col("x") < LENGTH) & (F.col("y") >= 0) & (F.col("y") < WIDTH))
    cells = stage_table(inside.groupBy(at("x").alias("cell_col"), at("y").alias("cell_row")).agg(F.count("*").alias("n")), "cells")
    hot = cells.crossJoin(F.broadcast(cells.agg(F.avg("n").alias("mean")))).filter("n > mean")
    regions = stage_table(label_regions(hot, "cell_col", "cell_row", columns, tile), "regions")
    regions = regions.join(regions.groupBy("region").agg(F.count("*").alias("region_cells")), "region")
    steps = {"n_left": (-1, 0), "n_right": (1, 0), "n_below": (0, -1), "n_above": (0, 1)}
    return add_neighbors(cells, "cell_col", "cell_row", "n", steps, columns, rows).join(regions, ["cell_col", "cell_row"], "left").select(
        "cell_col", "cell_row", "n", *steps, F.col("region").cast("int").alias("region"), "region_cells")


def field_heat_map(spark: SparkSession, d: str) -> DataFrame:
    """Where players stand over all plays, in quarter-yard cells; the bounding box of every hot region is written."""
    out = stage_table(heat_map(positions(spark, d)), "heat-map")
    box = [f(c).alias(f"{f.__name__}_{c}") for c in ("cell_col", "cell_row") for f in (F.min, F.max)]
    write_and_reload(spark, out.filter("region is not null").groupBy("region").agg(F.count("*").alias("cells"), *box),
                     f"{work_path(spark, 'field_heat_map')}/regions")
    return out


def blend_crps(weight: float) -> F.Column:
    """The ranked probability score of ``weight`` times ``trees`` plus the rest of ``network``, certain from ``last`` on."""
    def add(a: F.Column, i: F.Column) -> F.Column:
        total = a["total"] + weight * F.get("trees", i) + (1 - weight) * F.get("network", i)
        miss = F.when(i >= F.col("last"), 1.0).otherwise(F.least(total, F.lit(1.0))) - (i - 99 >= F.col("yards")).cast("double")
        return F.struct(total.alias("total"), (a["sum"] + miss * miss).alias("sum"))

    begin = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(198)), begin, add, lambda a: a["sum"] / 199)


def yardage_forecast_blend(spark: SparkSession, d: str) -> DataFrame:
    """Both models' yardage forecasts, blended with the weight that scores best into one valid distribution a play.

    The blended table, the mean scores of the models and of the blend, and the plays without a
    usable forecast are written.
    """
    plays = read_table(spark, d, "plays", ["play_id", "yard_line", "yards"]).dropDuplicates(["play_id"])
    plays = plays.select("play_id", "yards", (199 - F.col("yard_line")).alias("last"))
    usable = (F.size("probs") == 199) & F.forall("probs", lambda p: F.coalesce((p >= 0) & (p < float("inf")) & ~F.isnan(p), F.lit(False)))
    made = read_table(spark, d, "yardage_forecasts").dropDuplicates(["play_id", "model"]).filter(F.col("probs").isNotNull()).filter(usable)
    own = made.groupBy("play_id").agg(*[F.max(F.when(F.col("model") == m, F.col("probs"))).alias(m) for m in ("trees", "network")])
    rows = stage_table(plays.join(own, "play_id").filter("trees is not null or network is not null"), "forecasts")
    weights = [k / 10 for k in range(11)]
    scores = rows.filter("trees is not null and network is not null").agg(*[F.avg(blend_crps(w)) for w in weights]).first()
    best = 0.5 if scores[0] is None else next(w for w, s in zip(weights, scores) if s <= min(scores) + 1e-12)
    filled = rows.withColumns({"trees": F.coalesce("trees", "network"), "network": F.coalesce("network", "trees")})
    share = F.zip_with("trees", "network", lambda t, n: best * t + (1 - best) * n)
    base = work_path(spark, "yardage_forecast_blend")
    out = write_and_reload(spark, filled.select("play_id", F.lit(best).alias("w_trees"), accumulate(share, F.col("last")).alias("cdf"),
                                                blend_crps(best).alias("crps")), f"{base}/blend")
    each = [F.avg(F.when(F.col(m).isNotNull(), s)).alias(m) for m, s in (("trees", blend_crps(1.0)), ("network", blend_crps(0.0)))]
    alone = [filled.join(rows.filter(f"{m} is not null").select("play_id"), "play_id", "left_semi").agg(s) for m, s in zip(("trees", "network"), each)]
    write_and_reload(spark, alone[0].crossJoin(alone[1]).crossJoin(out.agg(F.avg("crps").alias("blend"))), f"{base}/report")
    write_and_reload(spark, plays.join(rows, "play_id", "left_anti").select("play_id"), f"{base}/without")
    return out


YARDAGE_FORECAST_BLEND_SQL = """
with f as (select distinct on (play_id, model) play_id, model, probs from yardage_forecasts
           where len(probs) = 199 and len(list_filter(probs, lambda x: x >= 0 and isfinite(x))) = 199),
r as (select play_id, yards, 199 - yard_line as "last", t.probs t, n.probs n from plays
      left join (from f where model = 'trees') t using (play_id) left join (from f where model = 'network') n using (play_id)
      where t.probs is not null or n.probs is not null),
b as (select play_id, yards, "last", w / 10 w, t is not null and n is not null as both_made, unnest(range(199)) i,
        unnest(coalesce(t, n)) t, unnest(coalesce(n, t)) n from r, range(11) x(w)),
c as (select *, case when i >= "last" then 1 else least(1, sum(w * t + (1 - w) * n) over (partition by play_id, w order by i)) end cdf from b),
s as (select play_id, w, any_value(both_made) both_made, list(cdf order by i) cdf, avg((cdf - (i - 99 >= yards)::int) ^ 2) crps from c group by 1, 2),
m as (select w, avg(crps) s from s where both_made group by 1),
k as (select coalesce(min(w) filter (s <= (select min(s) from m) + 1e-12), 0.5) w from m)
select play_id, s.w::double w_trees, cdf, crps from s join k on s.w = k.w
"""
