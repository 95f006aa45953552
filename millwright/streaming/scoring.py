"""Streaming inference on scoring requests using a saved classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.models.artifacts import load_artifact
from millwright.models.scoring import with_failure_risk
from millwright.streaming.runner import Batch, publish_new_rows


def start_scoring(
    requests: DataFrame, model_path: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that scores requests and appends the results to ``scores``, deduplicating identical retries.

    The model is loaded and its required feature columns are validated before the stream starts.
    """
    classifier = load_artifact(requests.sparkSession, model_path)
    preprocessor = classifier.model.preparation
    features_df = preprocessor.complete(requests).select(
        "request_id", *preprocessor.features
    )

    def score_batch(batch: Batch) -> dict[str, DataFrame]:
        scored_df = with_failure_risk(batch.rows, classifier)
        return batch.append(
            scores=scored_df.select(
                "request_id", "failure_probability", "failure_prediction", "status"
            )
        )

    return publish_new_rows(features_df, output, score_batch, every)
