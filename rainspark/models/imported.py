"""Apply a rainfall model that was trained outside Spark and saved as a single file."""

import io
import pickle
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, when
from pyspark.sql.types import DoubleType

from rainspark.functions.values import all_finite
from rainspark.models.tree_dump import TreeDump
from rainspark.schemas import require_columns
from rainspark.sources.storage import literal_path

MAX_MODEL_BYTES = 256 * 2**20
_PREDICT_BATCH_ROWS = 10_000

Predictor = Callable[[np.ndarray], np.ndarray]


def _load_onnx(content: bytes) -> Predictor:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(content, options)
    (input_spec,) = session.get_inputs()
    dtype = np.float64 if input_spec.type == "tensor(double)" else np.float32
    return lambda batch: session.run(None, {input_spec.name: batch.astype(dtype)})[0]


def _load_joblib(content: bytes) -> Predictor:
    import joblib

    return joblib.load(io.BytesIO(content)).predict


def _load_pickle(content: bytes) -> Predictor:
    return pickle.loads(content).predict


_MODEL_LOADERS = {"onnx": _load_onnx, "joblib": _load_joblib, "pkl": _load_pickle}
MODEL_FORMATS = ("json", *_MODEL_LOADERS)


class ImportedModel:
    """A regressor serialized in one of `MODEL_FORMATS` that takes `features` in the given order.

    A `.json` dump of boosted trees is evaluated as Spark expressions. Other formats require the
    model's library on the executors. Loading `.joblib` and `.pkl` files can execute arbitrary
    code, so only use trusted files.
    """

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str]):
        extension = path.rsplit(".", 1)[-1]
        if extension not in MODEL_FORMATS:
            raise ValueError(
                f"unknown model format {extension!r}; choose from {', '.join(MODEL_FORMATS)}"
            )
        file_df = spark.read.format("binaryFile").load(literal_path(path))
        row = file_df.where(col("length") <= MAX_MODEL_BYTES).select("content").first()
        if row is None:
            raise ValueError(f"{path} is empty or over {MAX_MODEL_BYTES} bytes")
        self.features = list(features)
        content = bytes(row.content)
        if extension == "json":
            self._rain = TreeDump(content).prediction(self.features)
        else:
            self._rain = self._by_library(spark, _MODEL_LOADERS[extension], content)

    def _by_library(
        self,
        spark: SparkSession,
        load_model: Callable[[bytes], Predictor],
        content: bytes,
    ) -> Column:
        """Build the prediction column with a batch UDF that loads the model once per worker."""
        broadcast_content = spark.sparkContext.broadcast(content)

        def make_predict_fn() -> Predictor:
            model = load_model(broadcast_content.value)
            return lambda batch: np.ravel(model(np.nan_to_num(batch))).astype(
                np.float64
            )

        predict_udf = predict_batch_udf(
            make_predict_fn,
            return_type=DoubleType(),
            batch_size=_PREDICT_BATCH_ROWS,
            input_tensor_shapes=[[len(self.features)]],
        )
        return predict_udf(array(*self.features).cast("array<double>"))

    def predict(self, df: DataFrame, output_col: str = "precip") -> DataFrame:
        """Add a prediction column, which is null where any feature is missing."""
        require_columns(df, self.features, "this model")
        return df.withColumn(output_col, when(all_finite(self.features), self._rain))
