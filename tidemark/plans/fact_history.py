"""Every state that the two fact tables ever had, as one table.

A place's annual rows change only when a file that names the place becomes current or is replaced. The
fact is therefore computed once for each place and span between two such moments, not for each listing.
Equal rows of neighbouring spans are then joined into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.files import bad_objects
from tidemark.plans.history import entity_files
from tidemark.plans.refresh import FACT_BUILDERS, last_rows, normalise
from tidemark.plans.schedule import current_spans
from tidemark.plans.specs import FACT_COLUMNS, SEA_LEVEL, SPECS, TEMPERATURE
from tidemark.session import fresh_dir
from tidemark.sources.fields import data_fields, headers
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_table, replace_table


def place_states(files: DataFrame) -> DataFrame:
    """The files behind each state of a place, from `files(entity, object_id, listed_at, replaced_at)`.

    A state is a struct of the place and the two moments between which its files stay the same.
    """
    moments = files.select("entity", F.explode(F.array("listed_at", "replaced_at")).alias("valid_from")).distinct()
    following = F.lead("valid_from").over(Window.partitionBy("entity").orderBy("valid_from"))
    states = moments.where("valid_from is not null").select(F.struct("entity", "valid_from", following.alias("valid_to")).alias("state"))
    start = F.col("state.valid_from")
    current = (start >= F.col("listed_at")) & (F.col("replaced_at").isNull() | (start < F.col("replaced_at")))
    return files.join(states, F.col("entity").eqNullSafe(F.col("state.entity")) & current).select("object_id", "state")


def fact_states(lake: Lake, dataset: str) -> DataFrame:
    """All fact rows of a dataset with how often (copies) and from when to when the fact held them.

    Files that would fail a refresh are left out, so the version before them stays current.
    """
    good = lake.objects().where(F.col("dataset") == dataset).join(bad_objects(lake).select("object_id"), "object_id", "left_anti")
    spans = current_spans(good).checkpoint()
    files = entity_files(lake, dataset, spans).join(spans.select("object_id", "listed_at", "replaced_at"), "object_id")
    states = place_states(files.checkpoint()).withColumnRenamed("object_id", "file")
    records = lake.records(dataset)
    fields = data_fields(records, headers(records, spans), SPECS[dataset].required)
    staged = normalise(fields, SPECS[dataset], keep=["object_id"])
    if dataset == SEA_LEVEL:
        # Only a file's last reading of a year can be the last of all files; the others need not meet every state.
        staged = last_rows(staged, ["object_id", "entity"]).drop("year")
    same = (F.col("object_id") == F.col("file")) & F.col("entity").eqNullSafe(F.col("state.entity"))
    fact = FACT_BUILDERS[dataset](staged.join(states, same).withColumn("entity", F.col("state")))
    measure, window_value = FACT_COLUMNS[dataset][2:]
    held = fact.groupBy(
        "entity.entity", "year", F.col(measure).alias("measure"), F.col(window_value).alias("window_value"),
        "entity.valid_from", "entity.valid_to",
    ).agg(F.count(F.lit(1)).alias("copies"))
    row = ["entity", "year", "measure", "window_value", "copies"]
    in_time = Window.partitionBy(*row).orderBy("valid_from")
    begins = F.coalesce(F.lag("valid_to").over(in_time) != F.col("valid_from"), F.lit(True)).cast("int")
    return (
        held.withColumn("begins", begins).withColumn("span", F.sum("begins").over(in_time)).groupBy(*row, "span")
        .agg(F.min("valid_from").alias("from"), F.max_by("valid_to", "valid_from").alias("to"))
        .select(F.lit(dataset).alias("dataset"), *row, F.col("from").alias("valid_from"), F.col("to").alias("valid_to"))
    )


def build_fact_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write the history of both facts as a table by dataset, and read it back."""
    lake, uri = Lake(spark, lake_root), f"{fresh_dir(spark, 'mart')}/mart/fact_history"
    history = fact_states(lake, TEMPERATURE).unionByName(fact_states(lake, SEA_LEVEL))
    replace_table(history, uri, ["dataset"])
    return read_table(spark, uri).select(history.columns)
