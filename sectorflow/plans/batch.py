"""Process a whole queue of sector requests at once, without looping over requests.

Each request is exploded into *legs*: one per named partner, or a single one for a world request.
Trade is aggregated once into weights per product and class, and totals per leg and sector. Requests
with the same map and year are then hashed into *batches* of bounded size. Each leg's totals are
replicated once per batch, however many requests share the leg, and merged within the partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    first,
    format_string,
    from_json,
    lit,
    map_from_entries,
    struct,
    to_json,
    when,
)

from sectorflow.functions.numbers import finite_or_null, sum_columns, weighted_avg
from sectorflow.operators.allocation import assign_sectors
from sectorflow.operators.fan_out import salted_join, repartition_for_fan_out
from sectorflow.operators.join_sides import broadcast_if_small, with_shuffle_hint
from sectorflow.operators.tariffs import flag_exempt
from sectorflow.plans.documents import build_result_documents
from sectorflow.plans.inputs import SectorInputs
from sectorflow.plans.schedules import UNIFORM_RATE
from sectorflow.plans.weights import compute_class_weights
from sectorflow.quality.requests import check_requests, write_rejected_requests
from sectorflow.schemas import PARTNER_GROUP, PARTNER_KEY, SECTOR_KEY, WORLD
from sectorflow.session import get_partition_count
from sectorflow.sources.mappings import parse_sector_maps
from sectorflow.sources.scratch import materialize
from sectorflow.sources.tables import save, store

LEG_KEY = ["map_file", "year", "partner_name"]
RUN_KEY = ["scenario_id", *LEG_KEY]
BATCH_KEY = ["map_file", "year", "batch"]
MEASURE_COLUMNS = ["trade_value", "weight", "liable_weight"]

LEGS_PER_BATCH = 2048
LEGS_PER_TASK = 4 * LEGS_PER_BATCH

# Sentinel partner for world legs. Cleaning drops rows with no partner name, so it cannot collide.
ALL_PARTNERS = ""
# Partner weights are independent of the sector map, whereas world weights depend on it.
WEIGHT_MAP_EXPR = f"if(partner_name = '{ALL_PARTNERS}', map_file, '') AS weighed_under"


def _explode_request_legs(valid_requests: DataFrame) -> DataFrame:
    n_batches = expr(f"ceil(sum(size(names)) / {LEGS_PER_BATCH}) AS n_batches")
    batch_counts = valid_requests.groupBy("map_file", "year").agg(n_batches)
    return valid_requests.join(batch_counts, ["map_file", "year"]).selectExpr(
        "request_id",
        "map_file",
        "year",
        "pmod(xxhash64(request_id), n_batches) AS batch",
        f"explode(if(is_world, array('{ALL_PARTNERS}'), array_distinct(names))) AS partner_name",
        "scenario_id",
        "exempt_intermediates",
        "size(names) = 1 AS is_alone",
        f"if(size(names) = 1, names[0], '{PARTNER_GROUP}') AS label",
    )


def _with_world_weights(weights: DataFrame) -> DataFrame:
    """Rescale weights to sum to the net value per partner and sector, as when merging partners.

    Only groups with a negative value need scaling, so the factors are a small hash aggregate.
    """
    key = ["map_file", *SECTOR_KEY]
    scale = (
        "coalesce(try_divide(greatest(sum(trade_value), 0D), sum(weight)), 0D) AS scale"
    )
    scales = weights.groupBy(key).agg(
        expr(scale), expr("min(trade_value) < 0 AS is_scaled")
    )
    factors = broadcast_if_small(
        materialize(scales.where("is_scaled").drop("is_scaled"))
    )
    return weights.join(factors, key, "left").withColumn(
        "weight", expr("weight * nvl(scale, 1)")
    )


def _allocate_leg_trade(
    leg_keys: DataFrame, trade: DataFrame, concordance: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Compute value and weight by product and class, once per partner and per map for the world.

    Flows are joined only to maps that have a world request, and are aggregated in the same stage.
    """
    # Co-locate each partner's flows so its sector totals are fully aggregated before the shuffle.
    flows = repartition_for_fan_out(
        trade.join(leg_keys, "year", "left_semi"), *PARTNER_KEY
    )
    weights = materialize(compute_class_weights(flows, concordance))
    key = [*PARTNER_KEY, "product_code", "cpc"]
    liable_expr = "if(is_exempt, 0D, weight)"
    world_legs = leg_keys.where(col("partner_name") == ALL_PARTNERS).drop(
        "partner_name"
    )
    world_df = (
        _with_world_weights(
            weights.join(world_legs, "year").join(sectors, ["map_file", "cpc"])
        )
        .withColumn("partner_name", lit(ALL_PARTNERS))
        .groupBy("weighed_under", *key)
        .agg(
            *sum_columns("trade_value", "weight"),
            expr(f"sum({liable_expr}) AS liable_weight"),
        )
    )
    partner_df = weights.withColumns(
        {"weighed_under": lit(""), "liable_weight": expr(liable_expr)}
    )
    return partner_df.select(world_df.columns).union(materialize(world_df))


def _aggregate_sector_measures(
    df: DataFrame, key: list[str], measures: list[str], alias: str
) -> DataFrame:
    """Return one row per key, with a map column from direction and sector to summed measures."""
    # Use string keys: map_zip_with matches them by hash, but compares struct keys pairwise.
    entry = struct(to_json(array("indicator", "sam")), struct(*measures))
    summed = df.groupBy(*key, "indicator", "sam").agg(*sum_columns(*measures))
    return summed.groupBy(key).agg(map_from_entries(collect_list(entry)).alias(alias))


def _sum_weighted_scenario_rates(
    legs: DataFrame,
    weights: DataFrame,
    sectors: DataFrame,
    scenarios: DataFrame,
    n_partitions: int,
) -> DataFrame:
    """Sum rate times weight per scenario, leg and sector, with and without the exemption."""
    runs = materialize(legs.select(RUN_KEY).distinct())
    scenario_ids = broadcast_if_small(runs.select("scenario_id"))
    # A valid scenario lists only the world and one request's partners, each once per product.
    rates = (
        scenarios.join(scenario_ids, "scenario_id", "left_semi")
        .where(finite_or_null("value").isNotNull())
        .groupBy("scenario_id", "indicator", "product_code")
        .agg(expr("map_from_entries(collect_list((partner_name, value))) AS rates"))
    )
    join_keys = ["product_code", "weighed_under", *PARTNER_KEY]
    weighted_rates = (
        salted_join(runs, rates, ["scenario_id"])
        .withColumn("rate", expr(f"coalesce(rates[partner_name], rates['{WORLD}'])"))
        .where("rate != 0")
        .selectExpr("* EXCEPT (rates)", WEIGHT_MAP_EXPR)
        .repartition(n_partitions, *join_keys)
        .join(
            with_shuffle_hint(weights.repartition(n_partitions, *join_keys)), join_keys
        )
        .join(sectors, ["map_file", "cpc"])
        .selectExpr(
            "*", "rate * weight AS points", "rate * liable_weight AS liable_points"
        )
        .repartition(n_partitions, *RUN_KEY)
    )
    return _aggregate_sector_measures(
        weighted_rates, RUN_KEY, ["points", "liable_points"], "rated"
    )


def _build_leg_rows(
    legs: DataFrame, totals: DataFrame, rate_sums: DataFrame, n_partitions: int
) -> DataFrame:
    """Compute value and tariff per request leg and sector, exploding only within each batch."""
    batch_totals = salted_join(
        legs.select("batch", *LEG_KEY).distinct(), totals, LEG_KEY
    )
    leg_totals = first("totals", ignorenulls=True).over(
        Window.partitionBy("batch", *LEG_KEY)
    )
    weighted_sum = f"""CASE WHEN scenario_id IS NULL
                      THEN {UNIFORM_RATE} * if(exempt_intermediates, liable_weight, weight)
                      ELSE if(exempt_intermediates, liable_points, points) END"""
    zip_expr = "map_zip_with(totals, nvl(rated, map()), (sector, traded, taxed) -> (traded, taxed))"
    return (
        legs.join(with_shuffle_hint(rate_sums), RUN_KEY, "left")
        .unionByName(batch_totals, allowMissingColumns=True)
        .repartition(n_partitions, *BATCH_KEY)
        .withColumn("totals", leg_totals)
        .where("is_alone IS NOT NULL")
        .selectExpr(*legs.columns, f"explode({zip_expr}) AS (sector, figures)")
        .select(*legs.columns, "sector", "figures.traded.*", "figures.taxed.*")
        .withColumn("tariff", expr(f"coalesce(try_divide({weighted_sum}, weight), 0D)"))
    )


def compute_request_results(
    valid_requests: DataFrame,
    trade: DataFrame,
    concordance: DataFrame,
    sector_maps: DataFrame,
    scenarios: DataFrame,
) -> DataFrame:
    """Compute sector rows per ``request_id``. ``trade`` must have an ``is_exempt`` column."""
    legs = materialize(_explode_request_legs(valid_requests))
    # Scale the partition count with the queue size, since larger partitions would spill.
    n_partitions = max(
        get_partition_count(legs.sparkSession), legs.count() // LEGS_PER_TASK
    )
    leg_keys = broadcast_if_small(
        materialize(legs.selectExpr(*LEG_KEY, WEIGHT_MAP_EXPR).distinct())
    )
    assigned = assign_sectors(concordance, sector_maps, ["map_file"]).select(
        "map_file", "cpc", "sam"
    )
    sectors = broadcast_if_small(materialize(assigned))
    weights = _allocate_leg_trade(leg_keys, trade, concordance, sectors)
    leg_weights = weights.join(leg_keys, ["weighed_under", "year", "partner_name"])
    totals = _aggregate_sector_measures(
        leg_weights.join(sectors, ["map_file", "cpc"]),
        LEG_KEY,
        MEASURE_COLUMNS,
        "totals",
    )
    rate_sums = _sum_weighted_scenario_rates(
        legs, weights, sectors, scenarios, n_partitions
    )
    leg_rows = _build_leg_rows(legs, totals, rate_sums, n_partitions)
    # Single-leg requests keep their tariff; averaging would zero it when the total is negative.
    avg_tariff = weighted_avg("tariff", "trade_value")
    tariff = when(col("is_alone"), F.max("tariff")).otherwise(avg_tariff)
    return (
        leg_rows.groupBy("request_id", *BATCH_KEY, "label", "sector", "is_alone")
        .agg(expr("sum(trade_value) AS trade_value"), tariff.alias("tariff"))
        .withColumn("sector", from_json("sector", "array<string>"))
        .selectExpr(
            "*", "sector[0] AS indicator", "label AS partner_name", "sector[1] AS sam"
        )
        .select("request_id", *SECTOR_KEY, "trade_value", "tariff")
    )


def process_request_batch(
    inputs: SectorInputs,
    requests: DataFrame,
    scenarios: DataFrame,
    map_documents: DataFrame,
    default_map: str,
    output_dir: str,
) -> DataFrame:
    """Process all valid requests and return the sector rows by ``request_id``.

    Writes ``refusals``, ``rows`` and ``documents`` under ``output_dir``. ``documents`` is JSON
    Lines with one ``{"request_id": ..., "document": ...}`` record per valid request, as a file per
    request would create millions of small files. It is gzipped because documents repeat their field
    names and the list of intermediates. A rerun overwrites all three, so the job is idempotent.
    """
    trade = materialize(inputs.trade())
    checked = materialize(check_requests(requests, trade, scenarios, map_documents))
    write_rejected_requests(checked, f"{output_dir}/refusals")
    valid_requests = checked.where("status = 'ok'").fillna({"map_file": default_map})

    intermediates = inputs.intermediates()
    flagged = flag_exempt(trade, intermediates)
    sector_maps = parse_sector_maps(map_documents)
    results = compute_request_results(
        valid_requests, flagged, inputs.concordance(), sector_maps, scenarios
    )
    sector_rows = store(results, f"{output_dir}/rows")

    documents = build_result_documents(
        valid_requests.select("request_id"), sector_rows, intermediates
    )
    json_line = format_string('{"request_id":%d,"document":%s}', "request_id", "body")
    save(
        documents.select(json_line),
        f"{output_dir}/documents",
        "text",
        compression="gzip",
    )
    return sector_rows
