"""Preparation and scoring as Spark ML stages.

Every stage here is an ordinary ``Transformer`` or ``Estimator``: it can stand in a
``pyspark.ml.Pipeline`` among Spark's own stages, and the fitted chain is saved and loaded as
one object. What a stage learns is either a few numbers, kept as parameters, or tables, which
are never collected: they are written once when the stage is fitted and again when it is saved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions import extract_title, known, sigmoid
from tabml.operators.clean import GroupMeanFill, ModeFill
from tabml.operators.features import assemble_array, fit_category_dictionary, index_categories
from tabml.operators.training import logistic, with_vector
from tabml.session import new_output_dir


def _param(name: str, doc: str, convert=None) -> Param:
    return Param(Params._dummy(), name, doc, convert or (lambda value: value))


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Takes the stage's settings as keyword arguments."""

    defaults: Mapping[str, object] = {}

    @keyword_only
    def __init__(self, **settings):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)

    def setting(self, name: str):
        return self.getOrDefault(name)


class _TableWriter(MLWriter):
    def __init__(self, stage: TableModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        names = {"tables": sorted(self.stage.tables)}
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, extraMetadata=names)
        for name, table in self.stage.tables.items():
            table.write.parquet(f"{path}/{name}")


class _TableReader(MLReader):
    def __init__(self, stage: type[TableModel]):
        super().__init__()
        self.stage = stage

    def load(self, path: str) -> TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = {name: self.sparkSession.read.parquet(f"{path}/{name}") for name in metadata["tables"]}
        stage = self.stage(tables)
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class TableModel(Model, MLWritable, MLReadable):
    """A fitted stage that has learned ``tables``."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        super().__init__()
        self.tables = dict(tables)

    @classmethod
    def learned(cls, stage: Estimator, tables: Mapping[str, DataFrame]) -> TableModel:
        """The model of a fitted ``stage``; its tables are written, so using them repeats no work."""
        kept = {}
        for name, table in tables.items():
            path = new_output_dir(table.sparkSession, f"learned_{name}")
            table.write.parquet(path)
            kept[name] = table.sparkSession.read.parquet(path)
        return stage._copyValues(cls(kept))

    def setting(self, name: str):
        return self.getOrDefault(name)

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class TitleMapper(_Stage, Transformer):
    """Titles of names, replaced by ``mapping`` where it has them."""

    inputCol = _param("inputCol", "column with the names", TypeConverters.toString)
    outputCol = _param("outputCol", "column for the titles", TypeConverters.toString)
    mapping = _param("mapping", "title to put in place of another")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        title = extract_title(self.setting("inputCol"))
        pairs = [F.lit(word) for pair in self.setting("mapping").items() for word in pair]
        if pairs:
            title = F.coalesce(F.try_element_at(F.create_map(*pairs), title), title)
        return dataset.withColumn(self.setting("outputCol"), title)


class _FillColumns(Params):
    inputCol = _param("inputCol", "column with missing values", TypeConverters.toString)
    outputCol = _param("outputCol", "column for the filled values", TypeConverters.toString)


class _GroupColumns(_FillColumns):
    groupCols = _param("groupCols", "columns that make the groups", TypeConverters.toListString)
    digits = _param("digits", "places to which means are rounded", TypeConverters.toInt)


class GroupMeanFiller(_Stage, Estimator, _GroupColumns):
    """Fills missing numbers with their group's mean, or the overall one for an unknown group."""

    defaults = {"digits": 0}

    def _fit(self, dataset: DataFrame) -> GroupMeanFillerModel:
        fill = GroupMeanFill.fit(dataset, self.setting("inputCol"), self.setting("groupCols"), self.setting("digits"))
        return GroupMeanFillerModel.learned(self, {"means": fill.means, "overall": fill.overall})


class GroupMeanFillerModel(TableModel, _GroupColumns):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill = GroupMeanFill(tuple(self.setting("groupCols")), self.setting("inputCol"), **self.tables)
        return fill.transform(dataset, self.setting("outputCol"))


class ModeFiller(_Stage, Estimator, _FillColumns):
    """Fills missing values with the most frequent one."""

    def _fit(self, dataset: DataFrame) -> ModeFillerModel:
        return ModeFillerModel.learned(self, {"mode": ModeFill.fit(dataset, self.setting("inputCol")).mode})


class ModeFillerModel(TableModel, _FillColumns):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return ModeFill(self.setting("inputCol"), **self.tables).transform(dataset, self.setting("outputCol"))


class _IndexColumns(Params):
    inputCols = _param("inputCols", "columns with categories", TypeConverters.toListString)
    outputCols = _param("outputCols", "columns for their indexes, in the same order", TypeConverters.toListString)


class CategoryIndexer(_Stage, Estimator, _IndexColumns):
    """Numbers the values of each column from 0 on, the most frequent first.

    Missing and unknown values get the number after the last.
    """

    def _fit(self, dataset: DataFrame) -> CategoryIndexerModel:
        dictionary = fit_category_dictionary(dataset, {c: c for c in self.setting("inputCols")})
        return CategoryIndexerModel.learned(self, {"dictionary": dictionary})


class CategoryIndexerModel(TableModel, _IndexColumns):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {c: (c, out) for c, out in zip(self.setting("inputCols"), self.setting("outputCols"))}
        return index_categories(dataset, self.tables["dictionary"], columns)


class _Classified(Params):
    featureCols = _param("featureCols", "numeric columns in the order of the weights", TypeConverters.toListString)
    labelCol = _param("labelCol", "column with the label, 0 or 1", TypeConverters.toString)


class CompleteRowClassifier(_Stage, Estimator, _Classified):
    """Logistic regression on numeric columns that copes with missing values.

    It learns from rows with a label of 0 or 1 and all features present. Other rows can be
    scored: those that lack a feature get no probability. ``settings`` are parameters of
    Spark's logistic regression.
    """

    settings = _param("settings", "parameters of the regression")
    defaults = {"settings": {}}

    def _fit(self, dataset: DataFrame) -> CompleteRowClassifierModel:
        names, label = self.setting("featureCols"), F.col(self.setting("labelCol"))
        rows = with_vector(dataset.where(label.isin(0, 1)), names, "__features")
        rows = rows.select("__features", label.cast("double").alias("__label"))
        fitted = logistic("__label", "__features", **self.setting("settings")).fit(rows)
        return CompleteRowClassifierModel(
            featureCols=names, labelCol=self.setting("labelCol"),
            weights=fitted.coefficients.toArray().tolist(), intercept=float(fitted.intercept),
        )


class CompleteRowClassifierModel(_Stage, Model, _Classified):
    """Adds ``margin``, ``probability`` of class 1 and ``prediction``, all null where a feature is missing."""

    weights = _param("weights", "a weight for each feature", TypeConverters.toListFloat)
    intercept = _param("intercept", "margin of a row of zeros", TypeConverters.toFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names, margin = self.setting("featureCols"), F.lit(self.setting("intercept"))
        for name, weight in zip(names, self.setting("weights")):
            margin = margin + F.lit(weight) * known(F.col(name).cast("double"))
        scored = dataset.withColumn("margin", F.when(assemble_array(names).isNotNull(), margin))
        return scored.withColumn("probability", sigmoid(F.col("margin"))).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("double")
        )
