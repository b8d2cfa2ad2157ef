"""Streaming job that answers career detail requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from careerrank.config import Weights
from careerrank.models.requests import career_details
from careerrank.sources.schemas import DETAIL_ANSWERS
from careerrank.sources.warehouse import Warehouse
from careerrank.streaming.runner import StreamCheckpoint


def answer_detail_requests(
    requests: DataFrame,
    profiles: DataFrame,
    descriptions: DataFrame,
    weight_mixes: DataFrame,
    warehouse: Warehouse,
    default_weights: Weights,
) -> DataStreamWriter:
    """Append one answer per detail request, using the same model as the batch job.

    The state store retains every request, so duplicates are detected however late they arrive. The
    file sink's commit log prevents a replayed batch from being appended twice.
    """
    answers = career_details(
        requests,
        profiles,
        descriptions,
        weight_mixes,
        default_weights,
        carry=("requested_at",),
    )
    writer = StreamCheckpoint(warehouse, DETAIL_ANSWERS).writer(answers)
    return writer.format("parquet").option("path", warehouse.path(DETAIL_ANSWERS))
