"""Named queries over a folder's ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktraits.llm import (
    collocations,
    decontamination,
    html_text,
    packing,
    personal_data,
    pseudo_likelihood,
    quality,
    simhash,
    token_files,
    toxicity,
    vector_codes,
)
from clicktraits.llm.span_candidates import BASE_KINDS
from clicktraits.llm.tokenizing import resolve_tokenizer_path
from clicktraits.operators.joins import lookup_join
from clicktraits.operators.skew import HotKeys
from clicktraits.sources.scratch import materialize, create_scratch_folder
from clicktraits.sources.tables import read_table

END_ID = 2
SEQUENCE_TOKENS = 4096
FILE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def _fold_condition(fold: int, num_folds: int) -> str:
    return f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> {fold}"


def _scores_to_predictions(scores: DataFrame, holdout_expr: str) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        "CAST(score >= 0.5 AS INT) AS predicted",
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read back each document's ``start``, ``n_tokens`` and checksum."""
    token_dir = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, token_dir, resolve_tokenizer_path(FILE_TOKENIZER), END_ID
    )
    return token_files.read_token_files(spark, token_dir).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.score_pseudo_likelihood(
        docs, pseudo_likelihood.train_language_model(docs)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score`` from a rule ensemble trained with a third of the labels held out."""
    holdout_expr = _fold_condition(1, 3)
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").where(f"NOT ({holdout_expr})")
    )
    return _scores_to_predictions(quality.score_quality(docs, model), holdout_expr)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` from a model trained with a fifth of the labels held out."""
    holdout_expr = _fold_condition(0, 5)
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(f"NOT ({holdout_expr})")
    )
    return _scores_to_predictions(toxicity.score_toxicity(docs, model), holdout_expr)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return each piece's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return packing.explode_pieces(sequences).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return html_text.extract_text(
        read_table(spark, data_dir, "pages"), carry=("page_id", "url")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, verbatim or with different numbers, names and units."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def near_duplicate_components(
    spark: SparkSession, data_dir: str, segments: int = 3
) -> DataFrame:
    """Return each document's SimHash ``fingerprint`` in hex and the minimum id in its near-duplicate component.

    ``segments=2`` gives the same result with more replication and far fewer comparisons, which suits billions of
    documents.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE, segments=segments
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest collocations of two to five words that occur at least 100 times."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the personal data (PII) spans in each document.

    Return base span counts by kind, a checksum of the base spans, and all ``spans`` as ``kind:start:end,...``.
    """

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    doc_spans = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return doc_spans.selectExpr(
        "*", "filter(spans, span -> span.base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code.

    Return the ``code`` in hex, its quantization ``error``, the total error for its label, and the codebook checksum.
    """
    codebooks, codes = vector_codes.compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    # Wrap the label in a struct to make the join null-safe.
    labelled_codes = materialize(
        codes.selectExpr("vec_id", "code", "error", "struct(label) AS label")
    )
    label_errors = materialize(
        labelled_codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    checksum = hashlib.sha256(
        ",".join(map(str, codebooks.ravel())).encode()
    ).hexdigest()
    return lookup_join(
        labelled_codes,
        label_errors,
        ["label"],
        ["vec_id"],
        HotKeys(labelled_codes, ["label"]),
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{checksum}' AS codebooks_sha256",
    )
