"""Classify products from their customs line descriptions and product codes.

The model is multinomial naive Bayes, implemented with joins and aggregations so that neither the
vocabulary nor a frequently traded product's descriptions have to fit in memory on a single node.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    regexp_extract_all,
)

from sectorflow.functions.codes import CHAPTER_DIGITS, HEADING_DIGITS, PRODUCT_DIGITS
from sectorflow.operators.fan_out import salted_join
from sectorflow.operators.ranking import add_global_row_number
from sectorflow.schemas import INTERMEDIATE
from sectorflow.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
CODE_PREFIX_LENGTHS = (CHAPTER_DIGITS, HEADING_DIGITS, PRODUCT_DIGITS - 1)
SMOOTHING = 0.25
# Frequent terms skew the join to labels, so they are salted into buckets of this many products.
PRODUCTS_PER_SALT_BUCKET = 500

# Selects the labelled products that are held out from training for evaluation.
IS_HELD_OUT = "right(product_code, 1) IN ('3', '7')"


def extract_product_terms(valid_lines: DataFrame) -> DataFrame:
    """Extract ``product_code, term, weight`` from each line's full description and code prefixes.

    A word's weight is the square root of the fraction of the product's lines that contain it, so
    weights are independent of trade frequency. Every product also gets the empty term, which
    ensures that products without a description still join to every label.
    """
    words = regexp_extract_all(
        expr("upper(coalesce(commodity_desc, ''))"), lit(WORD_PATTERN), 0
    )
    term_counts = materialize(
        valid_lines.select(
            "product_code", explode(array_union(words, lit([""]))).alias("term")
        )
        .groupBy("product_code", "term")
        .agg(expr("count(*) AS n_lines"))
    )
    products = term_counts.where("term = ''").selectExpr(
        "product_code", "n_lines AS n_all"
    )
    text_terms = term_counts.join(products, "product_code").selectExpr(
        "product_code", "term", "sqrt(n_lines / n_all) AS weight"
    )
    prefixes = ", ".join(
        f"'#' || left(product_code, {digits})" for digits in CODE_PREFIX_LENGTHS
    )
    code_terms = products.selectExpr(
        "product_code", f"explode(array({prefixes})) term", "1D AS weight"
    )
    return text_terms.unionByName(code_terms)


def compute_label_scores(
    terms: DataFrame, training: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``product_code, label, score``: the unnormalised log posterior per target and label.

    ``training`` has columns ``product_code, label``. Out-of-vocabulary terms are ignored.
    """
    term_counts = materialize(
        terms.join(training, "product_code")
        .groupBy("label", "term")
        .agg(expr("sum(weight) AS n"))
    )
    vocab_size = term_counts.agg(count_distinct("term")).scalar()
    label_stats = term_counts.groupBy("label").agg(
        expr("ln(sum(if(term = '', n, 0))) AS prior"), expr("sum(n) AS n_all")
    )
    # A term's log-likelihood is ``-unseen``, plus ``lift`` if it occurs with the label in training.
    label_stats = label_stats.withColumn(
        "unseen", log(col("n_all") / SMOOTHING + vocab_size)
    )
    known_terms = terms.join(targets, "product_code", "left_semi").join(
        term_counts, "term", "left_semi"
    )
    total_weights = known_terms.groupBy("product_code").agg(expr("sum(weight) AS size"))
    lifts = (
        salted_join(known_terms, term_counts, ["term"], PRODUCTS_PER_SALT_BUCKET)
        .groupBy("product_code", "label")
        .agg(expr(f"sum(weight * log1p(n / {SMOOTHING})) AS lift"))
    )
    return (
        lifts.join(total_weights, "product_code")
        .join(label_stats, "label")
        .selectExpr("product_code", "label", "prior + lift - size * unseen AS score")
    )


def _split_train_predict(
    products: DataFrame, unlabelled_role: str
) -> tuple[DataFrame, DataFrame]:
    """Split products into training and prediction sets.

    The prediction set has a ``role``: ``unlabelled_role`` if ``label`` is null, else ``test``.
    """
    products = materialize(products)
    training = products.where(f"label IS NOT NULL AND NOT {IS_HELD_OUT}")
    targets = products.where(f"label IS NULL OR {IS_HELD_OUT}").selectExpr(
        "product_code",
        f"if(label IS NULL, '{unlabelled_role}', 'test') AS role",
        "label",
    )
    return training, targets


def _get_traded_products(terms: DataFrame) -> DataFrame:
    return terms.where("term = ''").select("product_code")


def suggest_sectors(
    valid_lines: DataFrame, concordance: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``predicted_sam`` for unmapped and held-out products, with ``known_sam`` if any."""
    terms = extract_product_terms(valid_lines)
    labels = links.groupBy("product_code").agg(
        expr("if(count(*) = 1, min(sam), NULL) AS label")
    )
    labelled = _get_traded_products(terms).join(
        labels.where("label IS NOT NULL"), "product_code"
    )
    mapped = concordance.selectExpr("hs6 AS product_code")
    unmapped = _get_traded_products(terms).join(mapped, "product_code", "left_anti")
    training, targets = _split_train_predict(
        labelled.unionByName(unmapped, allowMissingColumns=True), "unmapped"
    )
    predictions = (
        compute_label_scores(terms, training, targets)
        .groupBy("product_code")
        .agg(expr("max_by(label, (round(score, 9), label)) AS predicted_sam"))
    )
    return targets.withColumnRenamed("label", "known_sam").join(
        predictions, "product_code", "left"
    )


def sector_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return the number of held-out products and the accuracy of their predicted sectors."""
    return suggestions.where("role = 'test'").selectExpr(
        "count(*) AS n_test", "avg(int(predicted_sam <=> known_sam)) AS accuracy"
    )


def score_intermediates(valid_lines: DataFrame, use_classes: DataFrame) -> DataFrame:
    """Score unclassified and held-out products by their probability of being intermediate goods."""
    terms = extract_product_terms(valid_lines)
    labels = use_classes.groupBy(expr("hs6 AS product_code")).agg(
        expr(f"any(category = '{INTERMEDIATE}') AS label")
    )
    training, targets = _split_train_predict(
        _get_traded_products(terms).join(labels, "product_code", "left"), "unclassified"
    )
    scores = (
        compute_label_scores(terms, training, targets)
        .groupBy("product_code")
        .agg(
            expr("max(if(label, score, NULL)) AS yes"),
            expr("max(if(label, NULL, score)) AS no"),
        )
    )
    probability = "coalesce(1 / (1 + exp(no - yes)), nvl2(yes, 1D, nvl2(no, 0D, 0.5D)))"
    return targets.join(scores, "product_code", "left").selectExpr(
        "product_code", "role", "label AS is_intermediate", f"{probability} AS score"
    )


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC (``auc``) of the intermediate-goods scores on held-out products.

    Uses the Mann-Whitney rank-sum formula, with average ranks for ties, to avoid a pairwise join.
    """
    ranks_by_score = (
        add_global_row_number(scored.where("role = 'test'"), ["score", "product_code"])
        .groupBy("score")
        .agg(
            expr("avg(place) AS place"),
            expr("count_if(is_intermediate) AS n_true"),
            expr("count_if(NOT is_intermediate) AS n_false"),
        )
    )
    u_statistic = "sum(place * n_true) - sum(n_true) * (sum(n_true) + 1) / 2"
    return ranks_by_score.selectExpr(
        "coalesce(sum(n_true), 0) AS n_intermediate",
        "coalesce(sum(n_false), 0) AS n_other",
        f"try_divide({u_statistic}, sum(n_true) * sum(n_false)) AS auc",
    )
