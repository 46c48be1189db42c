"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the stage before it kept and returns the
documents that it keeps, with the columns of the ``documents`` table; the last
one adds what it drew them by.  Between stages the documents are stored in the
shared folder, so a lost executor never costs more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, language_id, mixing, pii, simhash
from reviewlens.llm.jobs import document_topic
from reviewlens.llm.storage import stored


#: The posterior probability from which a predicted language counts more than a given label.
CONFIDENT = 0.999


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, labels those without a label and corrects labels that the text clearly belies.

    Without any label there is nothing to learn a language from: all documents
    with letters stay, as ``und``.  All other columns stay as they are.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}")).select("text", F.struct(*docs.columns).alias("document"))
    predicted = language_id.predict_language(lettered, language_id.fit_language_model(docs))
    sure = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= CONFIDENT)
    label = F.when(sure, F.col("lang_pred")).otherwise(F.coalesce("document.lang", "lang_pred"))
    return predicted.select(F.col("document").withField("lang", label).alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, radius=4).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and terms that give it away, by placeholders."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics get balanced shares of the tokens."""
    return mixing.mix(docs, document_topic()).filter("sampled").drop("sampled")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("mixture", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
