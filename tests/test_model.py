"""The learned real-profit proxy: held-out accuracy and output shape."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from regiscope.functions import id_key
from regiscope.plans import inputs, model


def test_model_beats_bound_on_held_out_ids(spark, sf01, scratch_dir):
    out = model.real_profit_model(spark, sf01, out_dir=f"{scratch_dir}/m")
    ids = (inputs.tables(spark, sf01).establishments.select(id_key("cnpj").alias("k"))
           .where(F.length("k") == 14).distinct().count())
    assert out.count() == ids == out.select("cnpj").distinct().count()
    assert out.where((F.col("probabilidade") < 0) | (F.col("probabilidade") > 1)).count() == 0
    labelled = out.where(F.col("rotulo").isNotNull())
    share = labelled.where("treino").count() / labelled.count()
    assert 0.75 <= share <= 0.85
    assert out.where(F.col("rotulo").isNull() & F.col("treino")).count() == 0
    test = labelled.where(~F.col("treino")).withColumn("label", F.col("rotulo").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade", labelCol="label").evaluate(test)
    assert auc >= 0.75
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(f"{scratch_dir}/m/model") is not None


def test_labels_are_joined_once_and_stored(spark, sf01, scratch_dir):
    scored = model.real_profit_model(spark, sf01, out_dir=f"{scratch_dir}/m")
    stored = spark.read.parquet(f"{scratch_dir}/m/features").select("cnpj", "rotulo", "treino")
    assert stored.exceptAll(scored.select(stored.columns)).count() == 0
