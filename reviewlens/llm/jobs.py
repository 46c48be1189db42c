"""The corpus operators applied to stored tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``documents``, ``pages``, ``embeddings``, ``benchmark``,
``conversations``), works on the whole table and returns its whole result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    chat_windows,
    decontamination,
    html_extraction,
    language_id,
    mixing,
    packing,
    pii,
    simhash,
    substring_dedup,
    topk_search,
    url_rules,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored web page."""
    return html_extraction.extract_main_text(_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over 4-word shingles and its group at 4 or fewer differing bits."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def document_topic(text: str = "text") -> Column:
    """A document's kind by the form of its text; stands in where the corpus has no subject labels."""
    return (
        F.when(F.contains(F.col(text), F.lit(" | ")), "table")
        .when(F.col(text) == F.upper(text), "capitals")
        .when(F.length(text) < 500, "note")
        .when(F.length(text) < 5000, "article")
        .when(F.col(text).isNotNull(), "long read")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and draw of every document for balanced sources, languages and topics."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix(docs, document_topic()).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations into windows and sums up, per conversation, what the windows say.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    break; ``loss_sha256`` covers all trained text.
    """
    read = chat_windows.read_back(chat_windows.format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, by windows of 13 words."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*(F.lit(k) for k in pii.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(of_kind(i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS)),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != pii.KINDS.index("term"))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


#: URL tokens that mark gambling, pill shops, adult sites, link farms and trackers.
UNWANTED_URL_WORDS = ("adult", "ads", "bets", "casino", "pills", "poker", "porn", "spam", "track", "viagra", "xxx")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict on every page's URL: by the longest fitting host rule, else by the words in the URL.

    ``rules`` has ``host``, ``path`` and ``verdict``.  ``rule`` is null where no host rule fits.
    """
    words = pages.sparkSession.createDataFrame([(w,) for w in UNWANTED_URL_WORDS], "word string")
    every = url_rules.host_rules(rules).union(url_rules.word_rules(words))
    judged = url_rules.judge_urls(pages, every)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") > 0, F.col("rule")).alias("rule"), "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, on numbers rounded down to 1/64."""
    vectors = _table(spark, data_dir, "embeddings").filter(topk_search.is_finite(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    found = topk_search.top_k(vectors.select("vec_id", scaled.alias("embedding")), F.col("vec_id") % 20 == 0)
    return found.withColumn("score", F.col("score").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that stand in several documents."""
    return substring_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document in sequences of 4096 tokens.

    ``tokenizer`` is the path of the tokenizer's definition; by default the
    lower-case word model in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        packed = packing.pack_documents(_table(spark, data_dir, "documents"), file.read())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four main directions, on numbers rounded down to 1/256."""
    vectors = _table(spark, data_dir, "embeddings").filter(topk_search.is_finite(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = whitening.whiten(vectors.select("vec_id", scaled.alias("embedding")))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
