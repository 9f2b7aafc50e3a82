"""Models learned from the registry's own columns.

* Real profit: which ids report revenue above the real-profit threshold. Labels come from revenue reports.
* Lookalikes: which ids resemble the current users of the incentive. Only users are known; an unlisted id may be a user in
  waiting as well as a company that the incentive doesn't suit, so the second fit counts each unlisted id partly as one and partly as the other.

Both fit a Spark ML pipeline (indexing, one-hot encoding, logistic regression) on about 80% of the ids, chosen by a
hash, so the split is random across ids but repeatable. Every registry id is scored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope import config
from regiscope.functions import id_key, tax_regime
from regiscope.operators.enrichment import classify_activity
from regiscope.operators.facts import attach_facts, fact_flag, key_facts
from regiscope.plans import inputs
from regiscope.plans.revenue import latest_revenue
from regiscope.sources import new_output_dir, write_parquet

CATEGORICAL = ("regime", "porte", "natureza", "divisao", "situacao", "matriz_filial")
NUMERIC = ("log_capital", "qtd_socios", "idade")
TRAIN_SHARE = 80


def _category(c: str) -> Column:
    """A categorical feature with NULL and empty values as one explicit level."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit("(vazio)")).otherwise(col)


def id_features(registry: DataFrame, as_of: _dt.date = config.SNAPSHOT_DATE, more: dict[str, Column] | None = None) -> DataFrame:
    """One row per 14-digit id with model features taken from one of its rows; ``more`` adds columns of ``registry``."""
    rows = registry.select(
        id_key("cnpj").alias("cnpj"),
        F.struct(
            tax_regime().alias("regime"),
            _category("porte").alias("porte"),
            _category("natureza").alias("natureza"),
            _category(F.substring("cnae_principal", 1, 2)).alias("divisao"),
            _category("situacao").alias("situacao"),
            _category("matriz_filial").alias("matriz_filial"),
            F.log1p(F.coalesce(F.col("capital_social").cast("double"), F.lit(0.0))).alias("log_capital"),
            F.coalesce(F.col("qtd_socios").cast("double"), F.lit(0.0)).alias("qtd_socios"),
            F.coalesce(F.datediff(F.lit(as_of), "data_abertura") / 365.25, F.lit(0.0))
            .cast("double").alias("idade"),
            *(column.alias(name) for name, column in (more or {}).items()),
        ).alias("f"),
    ).where(F.length("cnpj") == 14)
    return rows.groupBy("cnpj").agg(F.min("f").alias("f")).select("cnpj", "f.*")


def training_flag(seed: int = 7) -> Column:
    """True for about ``TRAIN_SHARE`` percent of ids, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(F.col("cnpj"), F.lit(seed)), F.lit(100)) < TRAIN_SHARE


def pipeline(categorical=CATEGORICAL, numeric=NUMERIC, weight: str | None = None) -> Pipeline:
    indexed, encoded = [f"{c}_i" for c in categorical], [f"{c}_v" for c in categorical]
    idx = StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*encoded, *numeric], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, ohe, vec, lr.setWeightCol(weight) if weight else lr])


def _chance() -> Column:
    return vector_to_array("probability").getItem(1).cast("double")


def labelled_ids(features: DataFrame, revenue: DataFrame) -> DataFrame:
    """``features`` with ``rotulo``, whether the id's revenue is above the threshold (NULL if unknown), and ``treino``."""
    labels = latest_revenue(revenue).select("cnpj", F.col("acima_limite").alias("rotulo"))
    return features.join(labels, "cnpj", "left").withColumn("treino", F.col("rotulo").isNotNull() & training_flag())


def scored_ids(data: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Chance of real profit for every row of ``data``, and the model. Each step of the fit reads ``data`` again, so it should be a stored table."""
    train = data.where("treino").withColumn("label", F.col("rotulo").cast("double"))
    model = pipeline().fit(train)
    return model.transform(data).select("cnpj", "rotulo", "treino", _chance().alias("probabilidade")), model


def _written(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    write_parquet(frame, path)
    return spark.read.parquet(path)


def _published(spark: SparkSession, root: str, scored: DataFrame, model: PipelineModel) -> DataFrame:
    """Save the model with its scores."""
    model.write().save(f"{root}/model")
    return _written(spark, scored, f"{root}/scores")


def real_profit_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the model on the labelled training ids, save it with the scores of every id."""
    t = inputs.tables(spark, base_dir)
    root = out_dir or new_output_dir(spark, "real_profit_model")
    data = _written(spark, labelled_ids(id_features(t.establishments), t.revenue_reports), f"{root}/features")
    return _published(spark, root, *scored_ids(data))


def lookalikes(data: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """Chance to be like the ids of ``data`` with ``rotulo``, for every id; learns from rows with ``treino`` alone.

    The first fit tells listed ids from the rest. The mean chance it gives to listed ids is the share of suitable companies that are
    listed at all, which turns each unlisted id's chance into the weight with which the second fit counts it as
    suitable. Without both kinds of rows there is nothing to learn: every id has the chance 0, and there is no model.
    """
    categorical, numeric = (*CATEGORICAL, "pd_nivel"), (*NUMERIC, "inova")
    train = data.where("treino").withColumn("label", F.col("rotulo").cast("double"))
    if train.select("rotulo").distinct().count() < 2:
        return data.select("cnpj", "rotulo", "treino", F.lit(0.0).alias("probabilidade")), None
    first = pipeline(categorical, numeric).fit(train)
    rated = first.transform(train).select(*train.columns, _chance().alias("g"))
    share = rated.where("rotulo").agg(F.avg("g")).first()[0]
    hidden = F.least(F.lit(1.0), (1 - share) / share * F.col("g") / (1 - F.col("g")))
    sides = F.when(F.col("rotulo"), F.array(F.struct(F.lit(1.0).alias("label"), F.lit(1.0).alias("peso")))).otherwise(
        F.array(F.struct(F.lit(1.0).alias("label"), hidden.alias("peso")), F.struct(F.lit(0.0).alias("label"), (1 - hidden).alias("peso"))))
    weighted = rated.withColumn("lado", F.explode(sides)).select(*data.columns, "lado.*")
    model = pipeline(categorical, numeric, "peso").fit(weighted)
    return model.transform(data).select("cnpj", "rotulo", "treino", _chance().alias("probabilidade")), model


def beneficiary_lookalikes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much every registry id resembles the current users of the incentive, to rank non-users by evidence.

    The beneficiary list gives the labels alone; no feature derives from it. The model is saved with the scores.
    """
    t = inputs.tables(spark, base_dir)
    root = out_dir or new_output_dir(spark, "beneficiary_lookalikes")
    tiers = classify_activity(t.establishments, inputs.clean_rules(t))
    features = id_features(tiers, more={"pd_nivel": _category("pd_nivel")})
    facts = key_facts(id_lists=inputs.id_lists(t, (config.BENEFICIARY_SOURCE, *config.INNOVATION_SOURCES)),
                      flags={"rotulo": [config.BENEFICIARY_SOURCE], "inova": config.INNOVATION_SOURCES})
    data = attach_facts(features, facts, "cnpj").withColumn("rotulo", fact_flag("rotulo")).withColumn("inova", fact_flag("inova").cast("double"))
    scored, model = lookalikes(_written(spark, data.withColumn("treino", training_flag()), f"{root}/features"))
    return _published(spark, root, scored, model) if model else _written(spark, scored, f"{root}/scores")
