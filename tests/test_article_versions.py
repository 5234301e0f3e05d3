"""The version table of articles against a plain Python statement of it."""

from collections import defaultdict

from finpassage import jobs
from finpassage.operators.articles import ARTICLE_COLUMNS, parse_articles, split_valid
from finpassage.sources.tables import read_table
from finpassage.streaming import versions


def plain_versions(spark, folder):
    """{version: (first seen, end)} from the landed rows and the parsed frames."""
    key = lambda r: tuple(tuple(r[c]) if c == "symbols" else r[c] for c in ARTICLE_COLUMNS)
    frames = read_table(spark, folder, "news_frames")
    received = defaultdict(list)
    for frame in frames.collect():
        received[frame.frame_id].append(frame.received_at)
    seen = defaultdict(list)
    for r in split_valid(read_table(spark, folder, "news_articles"))[0].collect():
        if r.fetched_at:
            seen[key(r)].append(r.fetched_at)
    for r in parse_articles(frames).where("reject_reason is null").collect():
        seen[key(r)] += received[r.frame_id]
    times = defaultdict(set)
    updated = ARTICLE_COLUMNS.index("updated_at")
    for version in seen:
        times[version[0]].add(version[updated])
    return {v: (min(at), min((t for t in times[v[0]] if t > v[updated]), default=None)) for v, at in seen.items()}


def test_versions_equal_a_plain_statement(spark, small_tables):
    got = jobs.article_versions(spark, small_tables).collect()
    found = {tuple(tuple(r[c]) if c == "symbols" else r[c] for c in ARTICLE_COLUMNS): (r.first_seen, r.valid_to) for r in got}
    assert len(found) == len(got) and any(end for _, end in found.values())
    assert found == plain_versions(spark, small_tables)


def test_a_repeated_load_changes_nothing_and_late_versions_take_their_place(spark, small_tables, tmp_path):
    news, path = read_table(spark, small_tables, "news_articles"), str(tmp_path / "versions")
    one = split_valid(news)[0].limit(1).collect()[0].asDict()
    rows = [one | {"updated_at": one["updated_at"].replace(year=year, month=1, day=1, hour=hour), "headline": title}
            for year, hour, title in [(2024, 1, "a"), (2024, 5, "b"), (2024, 5, "c"), (2026, 1, "d")]]
    versions.load_history_versions(spark.createDataFrame(rows, news.schema), path)
    versions.load_history_versions(spark.createDataFrame(rows * 2, news.schema), path)
    late = one | {"updated_at": rows[0]["updated_at"].replace(year=2025), "headline": "late"}
    versions.load_history_versions(spark.createDataFrame([late], news.schema), path, "late")
    ends = {r.headline: r.valid_to for r in versions.read_versions(spark, path).collect()}
    times = {r["headline"]: r["updated_at"] for r in rows}
    assert ends == {"a": times["b"], "b": late["updated_at"], "c": late["updated_at"], "late": times["d"], "d": None}
