"""Named jobs over a folder of landed tables: each takes ``(spark, tables_dir)``.

Each job reads the tables it needs from ``tables_dir`` (one ``<name>.parquet`` per table),
runs the library's operators with the parameters stated in its docstring, and returns a
DataFrame. Jobs that write tables put them in fresh folders under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpassage.functions import vectors as vec
from finpassage.functions.text import clean_news_text as clean_news_expr
from finpassage.functions.text import clean_qa_text as clean_qa_expr
from finpassage.functions.text import content_id, html_to_text as html_to_text_expr
from finpassage.functions.tokens import DEFAULT_TOKENIZER
from finpassage.operators import articles as art
from finpassage.operators import chunks as chk
from finpassage.operators import neighbors as nb
from finpassage.operators import ordering as order
from finpassage.operators import profile as prof
from finpassage.operators import training as train
from finpassage.operators.embed import TokenCountEmbedder, embed
from finpassage.operators.filters import DEFAULT_KEYWORDS
from finpassage.operators.filters import keyword_filter as keyword_filter_op
from finpassage.operators.sentiment import ticker_sentiment_daily as daily_sentiment
from finpassage.plans import curation, news_index, sft
from finpassage.schemas import QA_RECORD_WITH_SPLIT
from finpassage.session import scratch_path, spread
from finpassage.sources import news as news_src
from finpassage.sources import records as rec
from finpassage.sources.tables import read_table, table_path
from finpassage.streaming import index as live
from finpassage.streaming import versions as ver

# Time settings used by the news jobs: a reference time for look-back jobs and the month
# of landed history.
AS_OF = "2024-03-10T00:00:00Z"
LOOKBACK_DAYS = 4
HISTORY_FROM = "2024-03-01T00:00:00Z"
HISTORY_MID = "2024-03-16T00:00:00Z"
HISTORY_TO = "2024-04-01T00:00:00Z"
BACKFILL_SLICES = 4
ALL_TIMES = ("0001-01-01T00:00:00Z", "9999-12-31T00:00:00Z")
PRIOR_DAYS = 10

# Q&A settings: near-dedup threshold for the standalone jobs, top-k size, sample size.
DEDUP_THRESHOLD = 0.40
TOP_K = 50
SAMPLE_N = 100
EXAMPLE_KEYWORDS = ("ROI", "tax")
TRUNCATE_LENGTH = 384
INDEX_WIDTH = 384


def _articles(spark, d):
    return news_src.read_article_table(spark, table_path(d, "news_articles"))


def _qa(spark, d):
    return read_table(spark, d, "qa_records")


def _vectors(spark, d):
    return read_table(spark, d, "qa_vectors")


def _docs(spark, d):
    return art.article_to_document(_articles(spark, d))


# ------------------------------------------------------------------ column jobs

def html_to_text(spark: SparkSession, d: str) -> DataFrame:
    """Article bodies as plain text."""
    return spread(_articles(spark, d)).select("id", "updated_at", html_to_text_expr("content").alias("text"))


def clean_news_text(spark: SparkSession, d: str) -> DataFrame:
    """Headline and summary stripped, apostrophes repaired, non-ASCII removed."""
    return _articles(spark, d).select("id", "updated_at", clean_news_expr("headline").alias("headline"),
                                      clean_news_expr("summary").alias("summary"))


def clean_qa_text(spark: SparkSession, d: str) -> DataFrame:
    """Every text field of each Q&A record with white space collapsed."""
    return _qa(spark, d).select("row_id", *[clean_qa_expr(c).alias(c) for c in
                                            ("instruction", "input", "output", "chat_history")])


def content_ids(spark: SparkSession, d: str) -> DataFrame:
    """Content addresses of article bodies and headlines."""
    return _articles(spark, d).select("id", "updated_at", content_id("content").alias("content_id"),
                                      content_id("headline").alias("headline_id"))


def token_counts(spark: SparkSession, d: str) -> DataFrame:
    """Token counts of instruction, input and output, and their total."""
    return prof.token_counts(_qa(spark, d)).select("row_id", "instruction_tokens", "input_tokens", "output_tokens",
                                                   "total_tokens")


def l2_normalize(spark: SparkSession, d: str) -> DataFrame:
    """Q&A vectors scaled to unit length, with norm and error."""
    return vec.l2_normalize(_vectors(spark, d)).select("row_id", "vector", "norm", "error")


def train_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Training prompts of the raw records with the default chat template."""
    return train.render_prompts(train.qa_samples(_qa(spark, d), train.TRAINING))


def infer_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Inference prompts of the raw records: no answer, stop string kept."""
    return train.render_prompts(train.qa_samples(_qa(spark, d), "inference"), infer=True)


def instruction_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Instruction-style training texts ending with the end-of-sequence string."""
    return train.instruction_prompts(_qa(spark, d), "train", "</s>")


def tokenize_truncate(spark: SparkSession, d: str) -> DataFrame:
    """Answer token ids cut to the embedding window of 384."""
    return train.tokenize_truncate(_qa(spark, d), DEFAULT_TOKENIZER, TRUNCATE_LENGTH)


# ------------------------------------------------------------------ news tables

def symbol_subscription(spark: SparkSession, d: str) -> DataFrame:
    """Articles mentioning any watchlist symbol."""
    watch = read_table(spark, d, "watchlist")
    return art.symbol_subscription(_articles(spark, d), watch).select(
        "id", "headline", "created_at", "updated_at", "symbols", "source")


def parse_articles(spark: SparkSession, d: str) -> DataFrame:
    """Typed articles of the frame feed, with reject reasons; rejects are also set aside."""
    article_quarantine(spark, d)
    return art.parse_articles(news_src.read_frame_table(spark, table_path(d, "news_frames")))


def article_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Rejected frame elements and malformed frames, written to a quarantine table."""
    frames = news_src.read_frame_table(spark, table_path(d, "news_frames"))
    path = scratch_path(spark, "quarantine")
    art.quarantine(art.parse_frame_elements(frames)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def article_to_document(spark: SparkSession, d: str) -> DataFrame:
    """Valid articles as three-field documents."""
    return _docs(spark, d)


def feed_to_document(spark: SparkSession, d: str) -> DataFrame:
    """Sentiment feed items as two-field documents."""
    return art.feed_to_document(read_table(spark, d, "sentiment_feed"))


def sentiment_label(spark: SparkSession, d: str) -> DataFrame:
    """Feed items labelled by polarity sign."""
    return art.sentiment_label(read_table(spark, d, "sentiment_feed"))


def ticker_sentiment_daily(spark: SparkSession, d: str) -> DataFrame:
    """News volume and sentiment per ticker and day, from both news sources."""
    return daily_sentiment(_articles(spark, d), read_table(spark, d, "sentiment_feed"))


def labelled_news_export(spark: SparkSession, d: str) -> DataFrame:
    """Labelled feed items written as JSON records and read back."""
    labelled = art.sentiment_label(read_table(spark, d, "sentiment_feed"))
    path = scratch_path(spark, "labelled-news")
    rec.write_json_records(labelled.select("item_id", "headline", "date", "content", "sentiment"), path)
    return rec.read_written_records(spark, path, labelled.schema)


def build_points(spark: SparkSession, d: str) -> DataFrame:
    """One point row per chunk of every valid article."""
    return chk.build_points(_docs(spark, d))


def chunk_documents(spark: SparkSession, d: str) -> DataFrame:
    """Chunks of every document field within the 382-token budget."""
    return chk.chunk_documents(_docs(spark, d))


def chunk_dedup(spark: SparkSession, d: str) -> DataFrame:
    """One chunk row per content id, the latest version winning."""
    return chk.chunk_dedup(chk.build_points(_docs(spark, d)))


def chunk_token_profile(spark: SparkSession, d: str) -> DataFrame:
    """Token profile of the passages an index of every valid article holds, per field."""
    return chk.chunk_token_profile(chk.indexed_passages(_docs(spark, d)))


def embed_chunks(spark: SparkSession, d: str) -> DataFrame:
    """One hashed-feature vector per distinct chunk text."""
    points = chk.resolve_latest(chk.build_points(_docs(spark, d)), "chunk_id", chk.CHUNK_VERSION)
    return embed(points.select("chunk_id", "text"), news_index.default_embedder())


def lookback_filter(spark: SparkSession, d: str) -> DataFrame:
    """Articles created in the four days up to the reference time."""
    return art.lookback_filter(_articles(spark, d), AS_OF, LOOKBACK_DAYS).select(
        "id", "headline", "created_at", "updated_at", "content", "symbols", "source")


def time_slices(spark: SparkSession, d: str) -> DataFrame:
    """March articles labelled with one of four equal backfill slices; writes the slice table."""
    time_slice_table(spark, d).write.parquet(scratch_path(spark, "slices"))
    return art.label_slices(_articles(spark, d), HISTORY_FROM, HISTORY_TO, BACKFILL_SLICES).select(
        "id", "created_at", "slice")


def time_slice_table(spark: SparkSession, d: str) -> DataFrame:
    """The four slices of March: (slice, start, end)."""
    return art.slice_table(spark, HISTORY_FROM, HISTORY_TO, BACKFILL_SLICES)


def news_history_scan(spark: SparkSession, d: str) -> DataFrame:
    """March history in (created_at, id) order with positions."""
    return news_src.news_history_scan(_articles(spark, d), HISTORY_FROM, HISTORY_TO)


# ------------------------------------------------------------------ vector tables

def batch_index(spark: SparkSession, d: str) -> DataFrame:
    """Backfill of March into a new passage vector table."""
    path = scratch_path(spark, "news-index")
    return news_index.batch_index(_articles(spark, d), path, HISTORY_FROM, HISTORY_TO,
                                  quarantine_path=scratch_path(spark, "news-rejects"), n_slices=BACKFILL_SLICES)


def recent_news_backfill(spark: SparkSession, d: str) -> DataFrame:
    """The last four days before the reference time, upserted into a table that already
    holds the six days before them."""
    import datetime as dt
    path = scratch_path(spark, "news-index")
    as_of = dt.datetime.fromisoformat(AS_OF.replace("Z", "+00:00"))
    articles = _articles(spark, d)
    news_index.batch_index(articles, path, (as_of - dt.timedelta(days=PRIOR_DAYS)).isoformat(),
                           (as_of - dt.timedelta(days=LOOKBACK_DAYS)).isoformat(), n_slices=BACKFILL_SLICES)
    return news_index.recent_news_backfill(articles, path, as_of, LOOKBACK_DAYS, n_slices=BACKFILL_SLICES,
                                           quarantine_path=scratch_path(spark, "news-rejects"))


def vector_table_compact(spark: SparkSession, d: str) -> DataFrame:
    """Two backfill runs (first half of March, then all of it) compacted into a snapshot."""
    path = scratch_path(spark, "news-index")
    articles = _articles(spark, d)
    news_index.batch_index(articles, path, HISTORY_FROM, HISTORY_MID)
    news_index.batch_index(articles, path, HISTORY_FROM, HISTORY_TO)
    return news_index.compact_index(spark, path).select("chunk_id", "article_id", "updated_at", "field_idx",
                                                        "chunk_idx", "text")


def feed_index(spark: SparkSession, d: str) -> DataFrame:
    """The sentiment feed indexed into its own vector table."""
    return news_index.feed_index(read_table(spark, d, "sentiment_feed"), scratch_path(spark, "feed-index"))


def search_by_text(spark: SparkSession, d: str) -> DataFrame:
    """The five nearest passages of each probe query's text, from a stored index of every article."""
    path = scratch_path(spark, "news-search")
    points = news_index.index_points(art.article_to_document(art.split_valid(_articles(spark, d))[0]),
                                     news_index.default_embedder())
    news_index.build_search_index(points, path)
    return news_index.search_by_text(read_table(spark, d, "search_queries"), path)


def live_news_search(spark: SparkSession, d: str) -> DataFrame:
    """The five nearest passages of each probe query, from one table of news history and live feed.

    The search index is built from the history and takes in what the live feed brings.
    """
    table, index = scratch_path(spark, "live-news"), scratch_path(spark, "live-news-search")
    rejects, embedder = scratch_path(spark, "live-news-rejects"), TokenCountEmbedder(INDEX_WIDTH)
    history = news_index.batch_index(_articles(spark, d), table, *ALL_TIMES, embedder=embedder, n_slices=1,
                                     quarantine_path=f"{rejects}/history")
    news_index.update_search_index(history, index)
    live.start_stream_index(_frame_stream(spark, d), table, scratch_path(spark, "live-news-checkpoint"),
                            quarantine_path=f"{rejects}/feed", embedder=embedder).awaitTermination()
    news_index.compact_index(spark, table)
    current = news_index.read_index(spark, table)
    news_index.update_search_index(current, index)
    return news_index.search_index(read_table(spark, d, "search_queries"), current, index, embedder)


def retire_stale_passages(spark: SparkSession, d: str) -> DataFrame:
    """The passages that current versions of articles hold, after the others were removed from an index of all news."""
    table, articles = scratch_path(spark, "news-index"), _articles(spark, d)
    news_index.batch_index(articles, table, *ALL_TIMES, n_slices=1)
    left = news_index.retire_stale_passages(articles, table, report_path=scratch_path(spark, "retired-passages"))
    return left.select("chunk_id", "article_id", "updated_at", "field_idx", "chunk_idx", "text")


def vector_search(spark: SparkSession, d: str) -> DataFrame:
    """The five Q&A vectors most similar to each probe query vector."""
    return nb.vector_search(_vectors(spark, d), read_table(spark, d, "search_queries"), k=5)


def approx_vector_search(spark: SparkSession, d: str) -> DataFrame:
    """Cell-index top-5 search of the probe queries over the Q&A vectors."""
    return nb.approx_vector_search(_vectors(spark, d), read_table(spark, d, "search_queries"), k=5)


def cell_index_search(spark: SparkSession, d: str) -> DataFrame:
    """The five best answers to every logged query from a stored cell index, with its recall.

    Recall is each query's share of the exact result; its mean is logged beside the index.
    """
    points, log = read_table(spark, d, "answer_vectors"), read_table(spark, d, "query_log")
    path = scratch_path(spark, "answer-cells")
    nb.build_cell_index(points, path, dim=INDEX_WIDTH)
    return nb.with_recall(nb.search_cell_index(spark, path, log, k=5),
                          nb.vector_search(points, log, k=5, dim=INDEX_WIDTH), f"{path}/recall")


def nearest_neighbor(spark: SparkSession, d: str) -> DataFrame:
    """Each Q&A vector's most similar other vector."""
    return nb.nearest_neighbor(_vectors(spark, d))


def near_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Q&A records kept by the in-order near-duplicate rule at cosine 0.40."""
    kept = nb.near_dedup(_qa(spark, d), _vectors(spark, d), DEDUP_THRESHOLD)
    return kept.select("row_id", "instruction", "input", "output")


def approx_near_dedup(spark: SparkSession, d: str) -> DataFrame:
    """Cell-based near-duplicate removal at cosine 0.40; writes a report of its neighbour recall."""
    kept, _report = nb.approx_near_dedup(_qa(spark, d), _vectors(spark, d), DEDUP_THRESHOLD,
                                         report_path=scratch_path(spark, "near-dedup-recall"))
    return kept.select("row_id", "instruction", "input", "output")


def search_recall_report(spark: SparkSession, d: str) -> DataFrame:
    """Recall of approximate search, neighbours and near-dedup (cosine 0.40) against exact."""
    return nb.recall_report(_qa(spark, d), _vectors(spark, d), read_table(spark, d, "search_queries"), k=5,
                            threshold=DEDUP_THRESHOLD)


# ------------------------------------------------------------------ Q&A curation

def keyword_filter(spark: SparkSession, d: str) -> DataFrame:
    """Q&A records whose question or answer mentions ROI or tax."""
    return keyword_filter_op(_qa(spark, d), EXAMPLE_KEYWORDS).select(
        "row_id", "instruction", "input", "output", "chat_history")


def token_budget_filter(spark: SparkSession, d: str) -> DataFrame:
    """Q&A records of at most 512 tokens."""
    return prof.token_budget_filter(prof.token_counts(_qa(spark, d)), 512).select(
        "row_id", "instruction", "input", "output", "total_tokens")


def qa_samples(spark: SparkSession, d: str) -> DataFrame:
    """Training samples of the records."""
    return train.qa_samples(_qa(spark, d), train.TRAINING)


def term_frequencies(spark: SparkSession, d: str) -> DataFrame:
    """The 200 most frequent terms of all questions and answers."""
    return prof.term_frequencies(prof.stack_text_columns(_qa(spark, d)), n=200)


def token_histogram(spark: SparkSession, d: str) -> DataFrame:
    """50-bin histograms of input, output and total token counts."""
    return prof.token_histogram(prof.token_counts(_qa(spark, d)), 50)


def token_stats(spark: SparkSession, d: str) -> DataFrame:
    """Exact token statistics per field."""
    return prof.token_stats(prof.token_counts(_qa(spark, d))).drop("rows")


def approx_token_stats(spark: SparkSession, d: str) -> DataFrame:
    """Token statistics per field with sketched quartiles."""
    return prof.token_stats(prof.token_counts(_qa(spark, d)), approx=True).drop("rows")


def perplexity(spark: SparkSession, d: str) -> DataFrame:
    """Perplexity over every per-token loss."""
    return prof.perplexity(read_table(spark, d, "qa_tokens"))


def stack_text_columns(spark: SparkSession, d: str) -> DataFrame:
    """All questions, then all answers, with positions."""
    return order.stack_positions(_qa(spark, d))


def top_k_by_tokens(spark: SparkSession, d: str) -> DataFrame:
    """The 50 records with most tokens."""
    return order.top_k_by_tokens(prof.token_counts(_qa(spark, d)), TOP_K).select("rank", "row_id", "total_tokens")


def head_samples(spark: SparkSession, d: str) -> DataFrame:
    """All records (no sample size set)."""
    return order.head_samples(_qa(spark, d)).select("row_id", "instruction", "input", "output", "chat_history")


def seeded_sample(spark: SparkSession, d: str) -> DataFrame:
    """100 records of the seed-42 shuffle."""
    return order.seeded_sample(_qa(spark, d), SAMPLE_N, 42).select("pos", "row_id", "input", "output")


def train_test_split(spark: SparkSession, d: str) -> DataFrame:
    """A seed-42 split with a 20% test side."""
    return order.train_test_split(_qa(spark, d), 0.2, 42).select("row_id", "split")


def _curation(spark, d):
    return curation.curate_qa(_qa(spark, d), _vectors(spark, d), DEFAULT_KEYWORDS)


def curate_qa(spark: SparkSession, d: str) -> DataFrame:
    """Train and test sets of the curated corpus, also written as record files with reports."""
    result = _curation(spark, d)
    curation.write_curated(result, scratch_path(spark, "curated"))
    return result.curated


def stage_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows in and out of every curation stage."""
    return curation.stage_counts(_curation(spark, d))


def curation_report(spark: SparkSession, d: str) -> DataFrame:
    """Token profiles of the raw, filtered and final sets."""
    return curation.curation_report(_curation(spark, d))


def curation_terms(spark: SparkSession, d: str) -> DataFrame:
    """The 200 leading words and word pairs of the raw, filtered and final sets."""
    return curation.curation_terms(_curation(spark, d))


def packed_training_sets(spark: SparkSession, d: str) -> DataFrame:
    """The curated corpus as packed 1,024-token sequences for training and for validation."""
    return sft.packed_training_sets(_curation(spark, d).curated, _qa(spark, d), scratch_path(spark, "packed-sets"))


def sequence_packing(spark: SparkSession, d: str) -> DataFrame:
    """Token rows packed into 1,024-token training sequences."""
    return train.sequence_packing(read_table(spark, d, "qa_tokens"), 2, 1024, 1)


def length_grouped_batches(spark: SparkSession, d: str) -> DataFrame:
    """Training batches of 4 similar-length examples in groups of 50 batches."""
    return train.length_grouped_batches(read_table(spark, d, "qa_tokens"), 4, 50, 42)


# ------------------------------------------------------------------ record files and splits

def dataset_split_scan(spark: SparkSession, d: str) -> DataFrame:
    """The train split of the records."""
    return _qa(spark, d).where(F.col("split") == "train")


def json_records_sink(spark: SparkSession, d: str) -> DataFrame:
    """Records written as JSON to a fresh folder and read back."""
    path = scratch_path(spark, "records")
    rec.write_json_records(_qa(spark, d), path)
    return rec.read_written_records(spark, path, QA_RECORD_WITH_SPLIT)


def dataset_publish(spark: SparkSession, d: str) -> DataFrame:
    """Records published with one folder per split and read back."""
    root = scratch_path(spark, "dataset")
    rec.publish_dataset(_qa(spark, d), root)
    return spark.read.parquet(root).select(*[f.name for f in QA_RECORD_WITH_SPLIT.fields])


# ------------------------------------------------------------------ streams

def _frame_stream(spark, d, max_files=None):
    return live.read_frame_table_stream(spark, table_path(d, "news_frames"), max_files_per_trigger=max_files)


def news_stream_scan(spark: SparkSession, d: str) -> DataFrame:
    """Every frame read through a checkpointed stream and landed unchanged."""
    out, ckpt = scratch_path(spark, "frames"), scratch_path(spark, "frames-checkpoint")
    live.start_frame_copy(_frame_stream(spark, d), out, ckpt).awaitTermination()
    return spark.read.schema("frame_id BIGINT, received_at TIMESTAMP, value STRING").parquet(out)


def stream_index(spark: SparkSession, d: str) -> DataFrame:
    """The passage vector table kept by the live index over the whole frame feed."""
    table, ckpt = scratch_path(spark, "live-index"), scratch_path(spark, "live-checkpoint")
    live.start_stream_index(_frame_stream(spark, d), table, ckpt,
                            quarantine_path=scratch_path(spark, "live-rejects")).awaitTermination()
    return news_index.read_index(spark, table)


def article_versions(spark: SparkSession, d: str) -> DataFrame:
    """Every version of every article from news history and live feed, with when it was current and first seen."""
    table = scratch_path(spark, "article-versions")
    ver.load_history_versions(_articles(spark, d), table)
    ver.start_version_stream(_frame_stream(spark, d), table, scratch_path(spark, "versions-checkpoint")).awaitTermination()
    return ver.read_versions(spark, table)


def stream_inspect(spark: SparkSession, d: str) -> DataFrame:
    """Frame and article metrics of the parsed feed, summed over its micro-batches."""
    metrics = scratch_path(spark, "parsed-metrics")
    live.start_stream_inspect(_frame_stream(spark, d), scratch_path(spark, "parsed"), metrics,
                              scratch_path(spark, "parsed-checkpoint")).awaitTermination()
    return live.total_metrics(spark, metrics)
