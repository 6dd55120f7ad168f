"""The models as stages of a ``pyspark.ml`` Pipeline, with saving and loading.

A stage names its columns and settings as Params, so pipelines can be copied,
tuned and stored like any other.  A fitted stage is saved as its Params and
the model's own folder.
"""

from __future__ import annotations

import os

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions.times import epoch_seconds, parse_reading_time
from pulsewatch.operators import autoencoder as ae
from pulsewatch.operators.iforest import DEFAULT_FEATURES, IsolationForest, IsolationForestModel


def _param(name: str, doc: str, kind=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=kind)


class ReadingEpoch(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a reading's time in whole seconds since 1970, as the forests use it."""

    def __init__(self, inputCol: str = "timestamp", outputCol: str = "epoch"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), epoch_seconds(parse_reading_time(self.getInputCol())))


class _Scoring(HasPredictionCol):
    scoreCol = _param("scoreCol", "column for the anomaly score", TypeConverters.toString)


class _SavedStage(MLWriter):
    """Writes a fitted stage: its Params beside the folder ``model``."""

    def __init__(self, stage: _Fitted):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.model.save(self.sparkSession, os.path.join(path, "model"))


class _StageReader(MLReader):
    def __init__(self, kind: type[_Fitted]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _Fitted:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind(self.kind.stored.load(self.sparkSession, os.path.join(path, "model")))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class _Fitted(Model, _Scoring, MLWritable, MLReadable):
    """A fitted model as a Pipeline stage; ``model`` is the model itself."""

    stored: type

    def __init__(self, model=None):
        super().__init__()
        self.model = model

    def write(self) -> MLWriter:
        return _SavedStage(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class ForestStageModel(_Fitted, HasInputCols):
    """Adds score and prediction of a fitted isolation forest."""

    stored = IsolationForestModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset, self.getOrDefault("scoreCol"), self.getPredictionCol())


class ForestStage(Estimator, _Scoring, HasInputCols, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Fits an isolation forest on ``inputCols``; ``keyCols`` identify rows for the seeded choice of samples."""

    numTrees = _param("numTrees", "number of trees", TypeConverters.toInt)
    sampleSize = _param("sampleSize", "rows per tree", TypeConverters.toInt)
    contamination = _param("contamination", "share of rows to flag")
    keyCols = _param("keyCols", "columns that identify a row", TypeConverters.toListString)

    def __init__(
        self,
        inputCols: list[str] | None = None,
        numTrees: int = 1000,
        sampleSize: int = 256,
        contamination: float = 0.005,
        keyCols: list[str] | None = None,
        seed: int = 42,
        scoreCol: str = "score",
        predictionCol: str = "prediction",
    ):
        super().__init__()
        features = inputCols or DEFAULT_FEATURES
        self._set(inputCols=features, numTrees=numTrees, sampleSize=sampleSize, contamination=contamination,
                  keyCols=keyCols or features, seed=seed, scoreCol=scoreCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> ForestStageModel:
        names = ("inputCols", "numTrees", "sampleSize", "contamination", "seed", "keyCols")
        forest = IsolationForest(*[self.getOrDefault(name) for name in names])
        return self._copyValues(ForestStageModel(forest.fit(dataset)))


class AutoencoderStageModel(_Fitted, HasInputCol):
    """Adds reconstruction error and prediction of a trained autoencoder."""

    stored = ae.AutoencoderModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score, prediction = self.getOrDefault("scoreCol"), self.getPredictionCol()
        error = self.model.score_column(dataset.sparkSession, [F.col(self.getInputCol())])
        return dataset.withColumn(score, error).withColumn(prediction, ae.verdict(F.col(score), self.model.threshold))


class AutoencoderStage(Estimator, _Scoring, HasInputCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Trains an autoencoder on equally long windows; flags errors above mean + 2 deviations of the training errors.

    ``hiddenSizes`` are the layers between input and output.  ``activation`` of
    the output is ``relu`` or ``linear``; the latter can rebuild negative values.
    """

    hiddenSizes = _param("hiddenSizes", "sizes of the inner layers", TypeConverters.toListInt)
    epochs = _param("epochs", "full passes over the windows", TypeConverters.toInt)
    learningRate = _param("learningRate", "step size of Adam")
    activation = _param("activation", "activation of the output layer", TypeConverters.toString)

    def __init__(
        self,
        inputCol: str = "sequence",
        hiddenSizes: list[int] | None = None,
        epochs: int = 100,
        learningRate: float = 1e-3,
        activation: str = "relu",
        seed: int = 0,
        scoreCol: str = "error",
        predictionCol: str = "prediction",
    ):
        super().__init__()
        self._set(inputCol=inputCol, hiddenSizes=hiddenSizes or [5, 2, 5], epochs=epochs, learningRate=learningRate,
                  activation=activation, seed=seed, scoreCol=scoreCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> AutoencoderStageModel:
        column, activation = self.getInputCol(), self.getOrDefault("activation")
        windows = dataset.select(F.col(column).alias("sequence")).where(F.col(column).isNotNull()).persist()
        try:
            first = windows.first()
            if first is None:
                raise ValueError("no windows to train on")
            sizes = [len(first[0]), *self.getOrDefault("hiddenSizes"), len(first[0])]
            start = ae.init_layers(sizes, self.getSeed())
            layers, _ = ae.train(windows, start, self.getOrDefault("epochs"), self.getOrDefault("learningRate"), activation=activation)
            error = ae.AutoencoderModel(layers, None, activation).score_column(dataset.sparkSession)
            threshold = windows.select(error.alias("error")).agg(F.avg("error") + 2 * F.stddev_samp("error")).first()[0]
        finally:
            windows.unpersist()
        return self._copyValues(AutoencoderStageModel(ae.AutoencoderModel(layers, threshold, activation)))
