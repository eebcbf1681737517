"""Predictive jobs: TAP transmission failure risk and daily traffic forecasts.

The failure model is a Spark ML pipeline trained where the data lives; the
forecast fits one small least-squares model per major carrier over that
carrier's daily totals (a few hundred rows), grouped by Spark.
"""

from __future__ import annotations

import datetime as _dt
import json

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.config import CALENDAR_END, CALENDAR_START
from starload.functions.dates import ntz_lit
from starload.functions.text import clean
from starload.operators.dedup import distinct_rows, pick_per_key
from starload.sources.readers import Sources

FAILED = ["ERR", "RECH"]
_NUMERIC = ["intento_transmision", "cantidad_cdrs_incluidos", "monto_total_sdr_d", "hora", "dia_semana"]


def labelled_attempts(sources: Sources) -> DataFrame:
    """Distinct log rows with an outcome: label 0 for ENV, 1 for ERR or RECH.

    Only inputs known when the attempt starts are kept: carrier, attempt
    number, CDR count, amount and creation time.
    """
    columns = [
        "id_log", "id_operador", "estado_envio", "intento_transmision", "cantidad_cdrs_incluidos", "monto_total_sdr", "fecha_creacion"
    ]
    log = distinct_rows(sources.table("byte_envio_tap_log"), columns)
    status = clean("estado_envio")
    rows = log.where(status.isin("ENV", *FAILED)).select(
        "id_log",
        "fecha_creacion",
        F.when(F.coalesce(clean("id_operador"), F.lit("")) == "", F.lit("N/A")).otherwise(clean("id_operador")).alias("operador"),
        F.coalesce("intento_transmision", F.lit(0)).cast("double").alias("intento_transmision"),
        F.coalesce(F.col("intento_transmision").cast("string"), F.lit("N/A")).alias("intento_cat"),
        F.coalesce("cantidad_cdrs_incluidos", F.lit(0)).cast("double").alias("cantidad_cdrs_incluidos"),
        F.coalesce("monto_total_sdr", F.lit(0)).cast("double").alias("monto_total_sdr_d"),
        F.coalesce(F.hour("fecha_creacion"), F.lit(0)).cast("double").alias("hora"),
        F.coalesce(F.weekday("fecha_creacion"), F.lit(0)).cast("double").alias("dia_semana"),
        status.isin(*FAILED).cast("double").alias("label"),
    )
    return rows


def failure_pipeline() -> Pipeline:
    """Carrier and attempt-number one-hot plus numeric inputs into a regularised logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["operador", "intento_cat"], outputCols=["operador_idx", "intento_idx"], handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["operador_idx", "intento_idx"], outputCols=["operador_vec", "intento_vec"], handleInvalid="keep"
            ),
            VectorAssembler(inputCols=["operador_vec", "intento_vec", *_NUMERIC], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=100),
        ]
    )


def train_failure_model(sources: Sources, cutoff: _dt.date, model_dir: str | None = None) -> PipelineModel:
    """Fit the failure model on attempts created before ``cutoff``; save it with its cut-off."""
    rows = labelled_attempts(sources)
    train = rows.where(F.col("fecha_creacion") < ntz_lit(cutoff))
    model = failure_pipeline().fit(train)
    if model_dir:
        model.write().overwrite().save(f"{model_dir.rstrip('/')}/model")
        meta = sources.spark.createDataFrame(
            [(cutoff.isoformat(), json.dumps({"features": ["operador", *_NUMERIC]}))], "training_cutoff string, inputs string"
        )
        meta.write.mode("overwrite").json(f"{model_dir.rstrip('/')}/training")
    return model


def score_failures(sources: Sources, model: PipelineModel, cutoff: _dt.date) -> DataFrame:
    """Failure probability of every labelled attempt created on or after ``cutoff``."""
    rows = labelled_attempts(sources).where(F.col("fecha_creacion") >= ntz_lit(cutoff))
    scored = model.transform(rows)
    return scored.select("id_log", vector_to_array("probability")[1].alias("p_fail"))


def shipment_failure_model(sources: Sources, model_dir: str, cutoff: _dt.date = _dt.date(2024, 5, 1)) -> DataFrame:
    """Train on attempts before ``cutoff``, keep the model under ``model_dir`` and score the rest."""
    model = train_failure_model(sources, cutoff, model_dir)
    return score_failures(sources, model, cutoff)


# ----------------------------------------------------------------- forecast

_FORECAST_SCHEMA = "code string, fecha date, volumen_kb_forecast double"


def _fit_and_forecast(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("fecha")
        days = pd.to_datetime(pdf["fecha"])
        t = (days - days.min()).dt.days.to_numpy(dtype=float)
        dow = days.dt.weekday.to_numpy()
        y = pdf["volumen_kb"].to_numpy(dtype=float)
        x = np.column_stack([np.ones_like(t), t] + [(dow == d).astype(float) for d in range(1, 7)])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        last = days.max()
        future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D")
        tf = (future - days.min()).days.to_numpy(dtype=float)
        fd = future.weekday.to_numpy()
        xf = np.column_stack([np.ones_like(tf), tf] + [(fd == d).astype(float) for d in range(1, 7)])
        yf = np.clip(xf @ coef, 0.0, None)
        return pd.DataFrame({"code": pdf["code"].iloc[0], "fecha": future.date, "volumen_kb_forecast": yf})

    return run


def traffic_forecast(
    sources: Sources,
    horizon_days: int = 28,
    min_share: float = 0.02,
    span: tuple[_dt.date, _dt.date] | None = None,
) -> DataFrame:
    """Daily data volume forecast for each carrier holding at least ``min_share`` of the volume.

    The model per carrier is a linear trend plus a weekday effect, fitted by
    least squares on the carrier's daily totals (idle days count 0) over
    ``span``; the forecast covers ``horizon_days`` days after the span. By
    default the span is that of the sessions whose day lies in the calendar.
    """
    sessions = sources.table("byte_gprs_sv").select(
        "id_sesion", "id_operador", F.col("fecha_hora_conexion").alias("fecha_hora"), "total_volumen_kb", "fecha_registro"
    )
    vol = pick_per_key(sessions, ["id_sesion"], [F.col("fecha_registro")], highest=False)
    if span is None:
        day = F.to_date("fecha_hora")
        span = vol.where(day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))).agg(F.min(day), F.max(day)).first()
        if span[0] is None:
            return sources.spark.createDataFrame([], _FORECAST_SCHEMA)
    lo, hi = F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date")
    daily = (
        vol.where(F.to_date("fecha_hora").between(lo, hi))
        .groupBy(clean("id_operador").alias("code"), F.to_date("fecha_hora").alias("fecha"))
        .agg(F.coalesce(F.sum("total_volumen_kb"), F.lit(0)).cast("double").alias("volumen_kb"))
        .where(F.col("code").isNotNull())
    )
    totals = daily.groupBy("code").agg(F.sum("volumen_kb").alias("__v"))
    share = totals.withColumn("__s", F.col("__v") / F.sum("__v").over(Window.partitionBy()))
    major = share.where(F.col("__s") >= min_share).select("code")
    grid = major.select("code", F.explode(F.sequence(lo, hi)).alias("fecha"))
    filled = grid.join(daily, ["code", "fecha"], "left").fillna(0.0, ["volumen_kb"])
    return filled.groupBy("code").applyInPandas(_fit_and_forecast(horizon_days), _FORECAST_SCHEMA)
