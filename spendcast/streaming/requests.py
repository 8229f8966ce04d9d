"""Continuous what-if scoring of submitted requests.

The two models are loaded once when the query starts and embedded in the
plan; each request is validated and scored exactly as the batch job does and
appended to a Parquet table whose sink log makes every request appear once,
also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendcast.modeling.scoring import score_requests
from spendcast.modeling.trees import Ensemble
from spendcast.streaming.common import run_until_caught_up


def run_request_scoring(
    requests: DataFrame, spend: Ensemble, propensity: Ensemble, out_dir: str
) -> None:
    scored = score_requests(requests, spend, propensity)
    query = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out_dir}/scored")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
