"""Queries that run each operator on a full corpus folder with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.llm.bpe import BytePairCodec, encode_texts
from tillwater.llm.chat import compute_chat_digests, format_chats, decode_chats
from tillwater.llm.chat_template import ChatCodec, ChatTemplate
from tillwater.llm.corpus import Corpus, read_vocabulary_file
from tillwater.llm.jaccard import JaccardJoin
from tillwater.llm.labelled_pages import generate_labelled_pages
from tillwater.llm.library_tokenizer import LibraryTokenizer
from tillwater.llm.main_text import extract_main_text, fit_block_tree
from tillwater.llm.mixing import assign_cyclic_weights, mix_sources
from tillwater.llm.quality import fit_log_ratios, score_quality
from tillwater.llm.samples import sample_labelled_documents
from tillwater.llm.token_files import read_token_files, write_token_files
from tillwater.llm.top_k import quantise, top_inner_products
from tillwater.llm.toxicity import fit_toxicity, score_toxicity
from tillwater.runtime import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_TRUSTED_DOCUMENTS = 20_000
END_OF_DOCUMENT = 2
QUERY_SAMPLE_INTERVAL = 50


def load_multilingual_codec(spark: SparkSession) -> BytePairCodec:
    """Load the multilingual byte-level BPE codec."""
    return BytePairCodec.from_ranks(
        read_vocabulary_file(spark, "byte_bpe_multi_50k.tiktoken")
    )


def with_toxicity_scores(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Apply ``score_toxicity`` with a model fitted on the corpus, excluding held-out labels."""
    model = fit_toxicity(
        corpus.documents(), corpus.labels("toxic").where(~_is_held_out())
    )
    return score_toxicity(documents, model)


def with_quality_scores(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Apply ``score_quality`` with a sample of high-quality corpus documents as the trusted set."""
    positive_labels = corpus.labels("quality").where("label = 1")
    trusted = sample_labelled_documents(
        corpus.documents(), positive_labels, MAX_TRUSTED_DOCUMENTS
    )
    return score_quality(documents, fit_log_ratios(documents, trusted))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction, supporting evidence and held-out flag."""
    corpus = Corpus(spark, folder)
    scored = with_toxicity_scores(corpus.documents(), corpus).withColumn(
        "held_out", _is_held_out()
    )
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "terms", "neighbours"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format and decode each conversation, returning digests of its turns and training targets."""
    codec = ChatCodec(
        load_multilingual_codec(turns.sparkSession), ChatTemplate(learn_end=False)
    )
    return compute_chat_digests(decode_chats(format_chats(turns, codec), codec))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector, by quantised inner product."""
    vector = quantise(F.col("embedding")).alias("vector")
    vectors = Corpus(spark, folder).embeddings().select("vec_id", vector)
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return JaccardJoin(Corpus(spark, folder).documents()).classes()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    extracted = extract_main_text(Corpus(spark, folder).pages(), tree)
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, quality score and filter flags."""
    corpus = Corpus(spark, folder)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = with_quality_scores(corpus.documents(), corpus)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix sized at 150% of the corpus."""
    documents = Corpus(spark, folder).documents()
    allocations = mix_sources(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    tokenizer = LibraryTokenizer(read_vocabulary_file(spark, "byte_bpe_50k.json"))
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        Corpus(spark, folder).documents(), output_path, tokenizer, END_OF_DOCUMENT
    )
    stored = read_token_files(spark, output_path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = load_multilingual_codec(spark)
    encoded = encode_texts(Corpus(spark, folder).documents(), codec, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    """Return true for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
