"""Ready-made jobs over a folder of Parquet tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorwise.llm.benchmark_overlap import mark_overlap
from anchorwise.llm.exact_copies import exact_classes
from anchorwise.llm.pseudonyms import pseudonymize
from anchorwise.llm.quality_model import learn_quality, quality
from anchorwise.llm.repeated_passages import repeated_passages
from anchorwise.llm.secret_scan import find_secrets, train_ratio
from anchorwise.llm.shingle_join import shingle_components
from anchorwise.llm.token_trie import decode_ids, encode_text, read_vocabulary
from anchorwise.llm.toxic_grammar import ToxicGrammar, learn_grammar, toxicity
from anchorwise.llm.url_rules import judge_urls
from anchorwise.llm.warc import read_archives, write_archives
from anchorwise.session import new_work_dir

HOST_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the longest rule for its host and path."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, root, "pages"), rules)


def exact_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have identical texts, and which of them stays."""
    return exact_classes(_table(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten words in a row of a test item."""
    marked = mark_overlap(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    hit = F.aggregate("overlap.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return marked.select("doc_id", "overlap").select(
        "doc_id", "overlap.n_words", hit.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give both as digests.

    ``vocabulary`` is a tokenizer file; by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    spec = read_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = _table(spark, root, "documents").select("doc_id", encode_text("text", spec).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(decode_ids("ids", spec), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list what the records say."""
    path = new_work_dir(spark, "warc")
    write_archives(_table(spark, root, "pages"), path)
    def page(column):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")

    return (read_archives(spark, path, keep_data=False).where("last")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")))


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of all documents, never used to learn labels."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxic_grammar(spark: SparkSession, root: str) -> ToxicGrammar:
    """The grammar learned from the labels of all but the held-out documents."""
    return learn_grammar(_table(spark, root, "documents"), _table(spark, root, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    scored = _table(spark, root, "documents").select("doc_id", toxicity("text", toxic_grammar(spark, root)).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled as good text; 0.3 is enough to keep it."""
    docs = _table(spark, root, "documents")
    model = learn_quality(docs, _table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", quality("text", model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_samples(docs: DataFrame, *, texts: int = 2000, strings: int = 3000) -> DataFrame:
    """Labelled strings for the character models: value, secret.

    Ordinary ones are the longer words of at most ``texts`` documents, picked by a hash of
    their ids, without words that hold a credential.  Random ones are digests of ``strings``
    numbers, written in hex, base 64 and capitals with digits.
    """
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    words = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9_+/-]{8,}"), F.lit(0))).alias("value"))
             .where(~F.col("value").rlike("[0-9a-f]{16,}|AKIA[A-Z0-9]{12,}")))
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = docs.sparkSession.range(strings).select(F.explode(F.array(
        F.substring(digest, 1, 40), F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))).alias("value"))
    return words.select("value", F.lit(False).alias("secret")).unionByName(random.select("value", F.lit(True).alias("secret")))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the fixed patterns and all spans."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", find_secrets("text", train_ratio(secret_samples(docs))).alias("found"))
    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), listed("found").alias("spans"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by nine tenths or more of their three-word shingles."""
    return shingle_components(_table(spark, root, "documents"))


def pseudonymized_documents(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """All documents, with pseudonyms in place of personal data.

    Documents without any keep their text.  ``key`` defaults to the environment's
    PSEUDONYM_KEY, else to one that anybody can undo.
    """
    key = key or os.environ.get("PSEUDONYM_KEY", "public").encode()
    done = _table(spark, root, "documents").select("doc_id", pseudonymize("text", key).alias("new"))
    return done.select("doc_id", F.size("new.found").alias("n_values"), "new.found", "new.text")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that documents share, and where they are to be removed."""
    return repeated_passages(_table(spark, root, "documents"))
