"""Detect crawlers and scripts from their behaviour, even when they spoof a browser user agent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, lit, log

from hitloom.functions import measures, requests
from hitloom.functions.columns import first_match, null_to_false, alias_columns
from hitloom.models.logistic import fit_logistic_regression
from hitloom.operators.raw_keys import filter_complete_keys
from hitloom.workspace import materialize


def _client_feature_aggs() -> dict[str, Column]:
    """Return the aggregate expressions for per-client features.

    All support partial aggregation, so they need a single shuffle of one row per client per task.
    """

    def share_where(condition: Column) -> Column:
        return count_if(null_to_false(condition)) / count("*")

    status = col("status")
    url = col("url")
    hour = F.hour("timestamp")
    browser = requests.browser_type(col("user_agent"))
    return {
        "log_requests": log(count("*")),
        "active_hours": bit_count(bit_or(F.pow(lit(2), hour).cast("int"))),
        "night_share": share_where(hour < 6),
        "client_error_share": share_where(status.between(400, 499)),
        "revalidated_share": share_where(status == 304),
        "direct_share": share_where(requests.is_direct(col("referrer"))),
        "asset_share": share_where(
            requests.url_path(url).rlike(
                r"(?i)\.(css|js|ico|svg|png|jpe?g|gif|webp|woff2?)\z"
            )
        ),
        "query_share": share_where(url.contains("?")),
        "get_share": share_where(col("method") == "GET"),
        "bot_agent_share": share_where(browser == "Bot"),
        "other_agent_share": share_where(browser == requests.OTHER_BROWSER),
    }


def score_clients(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each client's label, ``data_split`` and ``score``, the predicted probability that it is automated.

    Clients labelled on the latest ``reviewed_on`` date are held out as ``test``; only earlier
    labels are used for training. Clients without a label are marked ``unlabelled``.
    """
    features = _client_feature_aggs()
    is_latest = col("reviewed_on") == labels.agg(F.max("reviewed_on")).scalar()
    split = first_match(
        [(col("is_automated").isNull(), "unlabelled"), (is_latest, "test")], "train"
    )
    clients = materialize(
        filter_complete_keys(records)
        .groupBy("ip")
        .agg(*alias_columns(request_count=measures.REQUEST_COUNT, **features))
        .join(labels, "ip", "left")
        .withColumn("data_split", split)
    )
    score = fit_logistic_regression(
        clients.filter(col("data_split") == "train"), "is_automated", list(features)
    )
    return clients.select(
        "ip", "request_count", "is_automated", "data_split", score.alias("score")
    )
