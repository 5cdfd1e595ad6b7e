"""Added queries (tagline timelines, capture gaps, thread, author and uploader activity, linked
sites, yearly churn, block changes, community topics, video comment days, capture status, outbound links, first responses, digest changes,
bucket momentum, video labels, topic first mentions) against plain pandas."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftlens.operators import history as H
from driftlens.plans import changes, forum, pages, pages_html


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_capture_gaps(spark, folder):
    got = pages.capture_gaps(spark, folder).toPandas().set_index("url")
    c = pd.read_parquet(os.path.join(folder, "captures.parquet"))
    t = pd.read_parquet(os.path.join(folder, "tracked_pages.parquet"))
    c = c.merge(t[["url"]], on="url")
    ok = c.timestamp.str.fullmatch(r"[0-9]{14}") & c.timestamp.between("20210101000000", "20251231235959")
    ok &= c.statuscode.fillna("200").eq("200")
    c = c[ok].drop_duplicates(["url", "timestamp"])
    c["t"] = pd.to_datetime(c.timestamp, format="%Y%m%d%H%M%S", errors="coerce")
    for url, g in c.groupby("url"):
        g = g.sort_values("timestamp")
        gaps = g.t.diff().dt.total_seconds().dropna() / 86400
        assert got.loc[url, "captures"] == len(g)
        if len(gaps):
            assert got.loc[url, "longest_gap_days"] == pytest.approx(gaps.max(), abs=5e-4 + 1e-9)


def test_thread_activity(spark, folder):
    got = forum.thread_activity(spark, folder).toPandas().set_index("post_id")
    cm = pd.read_parquet(os.path.join(folder, "forum_comments.parquet"))
    pid = cm.parent_id.where(cm.parent_id.str.startswith("t3_", na=False)).str[3:]
    pid = pid.fillna(cm.link_id.where(cm.link_id.str.startswith("t3_", na=False)).str[3:])
    counts = pid.dropna().value_counts()
    assert len(got) == len(counts)
    assert all(got.loc[k, "comments"] == n for k, n in counts.items())


def _num(x):
    """A dirty numeric value as float; missing or NaN gives None."""
    try:
        f = float(x)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def _named(a) -> bool:
    return isinstance(a, str) and a != "[deleted]"


def test_author_activity(spark, folder):
    got = forum.author_activity(spark, folder).toPandas().set_index("author")
    exp = {}
    for kind in ("posts", "comments"):
        df = pd.read_parquet(os.path.join(folder, f"forum_{kind}.parquet"))
        for r in df.to_dict("records"):
            if not _named(r["author"]):
                continue
            e = exp.setdefault(r["author"], {"posts": 0, "comments": 0, "subs": set(), "pe": 0.0, "cs": 0.0, "t": []})
            e[kind] += 1
            if isinstance(r["subreddit"], str):
                e["subs"].add(r["subreddit"])
            if kind == "posts":
                e["pe"] += (_num(r["score"]) or 0.0) + (_num(r["num_comments"]) or 0.0)
            else:
                e["cs"] += _num(r["score"]) or 0.0
            if _num(r["created_utc"]) is not None:
                e["t"].append(_num(r["created_utc"]))
    assert sorted(got.index) == sorted(exp)
    for a, e in exp.items():
        g = got.loc[a]
        assert (g.posts, g.comments, g.communities) == (e["posts"], e["comments"], len(e["subs"]))
        assert g.post_engagement == pytest.approx(e["pe"]) and g.comment_score == pytest.approx(e["cs"])
        if e["t"]:
            assert (g.first_activity, g.last_activity) == (min(e["t"]), max(e["t"]))
        else:
            assert pd.isna(g.first_activity) and pd.isna(g.last_activity)


HOST = re.compile(r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)")


def test_linked_domains(spark, folder):
    got = forum.linked_domains(spark, folder).toPandas().set_index(["subreddit", "host"])
    p = pd.read_parquet(os.path.join(folder, "forum_posts.parquet"))
    exp = {}
    for r in p.to_dict("records"):
        url = r["url"]
        if not isinstance(r["subreddit"], str) or not isinstance(url, str) or url.endswith(r["permalink"]):
            continue
        m = HOST.match(url)
        host = re.sub(r"^www\.", "", m.group(1).lower()) if m else ""
        if not host:
            continue
        e = exp.setdefault((r["subreddit"], host), {"n": 0, "authors": set(), "e": 0.0})
        e["n"] += 1
        if _named(r["author"]):
            e["authors"].add(r["author"])
        e["e"] += (_num(r["score"]) or 0.0) + (_num(r["num_comments"]) or 0.0)
    assert sorted(got.index) == sorted(exp)
    for k, e in exp.items():
        g = got.loc[k]
        assert (g.posts, g.authors) == (e["n"], len(e["authors"]))
        assert g.engagement == pytest.approx(e["e"])


def test_yearly_page_churn(spark, folder):
    got = changes.yearly_page_churn(spark, folder).toPandas().set_index(["slug", "year"])
    report = changes.pair_report(spark, folder).toPandas()
    report["year"] = report.to_ts.str[:4].astype(int)
    assert len(got) == report.groupby(["slug", "year"]).ngroups
    for (slug, year), g in report.groupby(["slug", "year"]):
        row = got.loc[(slug, year)]
        assert row.pairs == len(g) and row.significant == int((g.cosine_distance >= 0.05).sum())
        assert row.mean_magnitude == pytest.approx(g.magnitude_score.mean(), abs=1e-4 + 1e-9)
        assert (row.max_magnitude, row.max_distance) == (g.magnitude_score.max(), g.cosine_distance.max())
        assert row.abs_char_change == g.char_change.abs().sum()


def _blocks(text: str) -> list[tuple[str, str]]:
    out = []
    for part in re.split(r"\n(?=\[[A-Z][A-Z0-9_]*\])", text):
        s = part.strip()
        m = re.match(r"\[([A-Z][A-Z0-9_]*)\]", s)
        if m:
            out.append((re.sub(r"_[0-9]+(?=_|$)", "", m.group(1)), s[m.end():].strip()))
    return out


def test_block_changes_built_rows(spark):
    # Made-up page versions: a repeated paragraph, a renamed title, a list that appears, an
    # unlabelled preamble, a version without labels and a version with no text.
    v1 = "[SOURCE] x\n\n[TITLE] Old\n\n[P_0] same\n\n[P_1] same\n\n[P_2] gone\n\n[NAV_0] menu"
    v2 = "[SOURCE] x\n\npreamble\n[TITLE] New\n\n[P_0] same\n\n[P_3]  fresh  \n\n[UL_0_START]\n\n[UL_0_ITEM_0] a\n\n[UL_0_END]\n\n[NAV_0] menu"
    v3 = "no labels at all"
    rows = [
        ("/p", "20210101000000", "u1", v1, {}, 1),
        ("/p", "20210102000000", "u2", v2, {}, 1),
        ("/p", "20210102000000", "u2", v2, {}, 1),
        ("/p", "20210103000000", "u3", v3, {}, 1),
        ("/p", "20210104000000", "u4", None, {}, 1),
    ]
    schema = "path string, timestamp string, archive_url string, text string, taglines map<string,string>, collected_at long"
    got = {
        (r.from_ts, r.kind): (r.blocks_before, r.blocks_after, r.added, r.removed, r.changed)
        for r in H.block_changes(spark.createDataFrame(rows, schema)).collect()
    }
    first, second = "20210101000000", "20210102000000"
    assert got == {
        (first, "TITLE"): (1, 1, 1, 1, True),
        (first, "P"): (3, 2, 1, 2, True),
        (first, "NAV"): (1, 1, 0, 0, False),
        (first, "UL_START"): (0, 1, 1, 0, True),
        (first, "UL_ITEM"): (0, 1, 1, 0, True),
        (first, "UL_END"): (0, 1, 1, 0, True),
        (second, "TITLE"): (1, 0, 0, 1, True),
        (second, "P"): (2, 0, 0, 2, True),
        (second, "NAV"): (1, 0, 0, 1, True),
        (second, "UL_START"): (1, 0, 0, 1, True),
        (second, "UL_ITEM"): (1, 0, 0, 1, True),
        (second, "UL_END"): (1, 0, 0, 1, True),
    }


def test_capture_status_mix(spark, folder):
    got = pages.capture_status_mix(spark, folder).toPandas().set_index(["url", "year"])
    c = pd.read_parquet(os.path.join(folder, "captures.parquet"))
    t = pd.read_parquet(os.path.join(folder, "tracked_pages.parquet"))
    c = c.merge(t[["url"]], on="url")
    c = c[pd.to_datetime(c.timestamp.where(c.timestamp.str.fullmatch(r"[0-9]{14}")), format="%Y%m%d%H%M%S", errors="coerce").notna()]

    def cls(s):
        if s is None:
            return "2"
        return s[0] if re.fullmatch(r"[2-5][0-9][0-9]", s) else "other"

    c = c.assign(year=c.timestamp.str[:4].astype(int), cls=c.statuscode.map(cls))
    assert len(got) == c.groupby(["url", "year"]).ngroups
    for (url, year), g in c.groupby(["url", "year"]):
        row = got.loc[(url, year)]
        n = g.cls.value_counts()
        assert (row.captures, row.digests) == (len(g), g.digest.nunique())
        assert (row.ok, row.redirects, row.client_errors, row.server_errors, row.other) == tuple(
            int(n.get(k, 0)) for k in ("2", "3", "4", "5", "other")
        )


def test_first_response_time(spark, folder):
    got = forum.first_response_time(spark, folder).toPandas().set_index("subreddit")
    p = pd.read_parquet(os.path.join(folder, "forum_posts.parquet"))
    cm = pd.read_parquet(os.path.join(folder, "forum_comments.parquet"))
    posts = {}
    for r in p.to_dict("records"):
        sub, t = posts.get(r["id"], (None, None))
        subs = [x for x in (sub, r["subreddit"]) if isinstance(x, str)]
        times = [x for x in (t, _num(r["created_utc"])) if x is not None]
        posts[r["id"]] = (min(subs) if subs else None, min(times) if times else None)
    first = {}
    for r in cm.to_dict("records"):
        ref = next((x[3:] for x in (r["parent_id"], r["link_id"]) if isinstance(x, str) and x.startswith("t3_")), None)
        if ref is None:
            continue
        t = _num(r["created_utc"])
        prev = first.get(ref, [0, None])
        prev[0] += 1
        if t is not None:
            prev[1] = t if prev[1] is None else min(prev[1], t)
        first[ref] = prev
    per = {}
    for pid, (sub, posted) in posts.items():
        if sub is None:
            continue
        e = per.setdefault(sub, [0, 0, []])
        e[0] += 1
        if pid in first:
            e[1] += 1
            if posted is not None and first[pid][1] is not None:
                e[2].append((first[pid][1] - posted) / 3600.0)
    assert sorted(got.index) == sorted(per)
    for sub, (n, answered, hours) in per.items():
        g = got.loc[sub]
        assert (g.posts, g.answered) == (n, answered)
        if hours:
            assert g.mean_hours_to_first_comment == pytest.approx(sum(hours) / len(hours))
            assert g.max_hours_to_first_comment == pytest.approx(max(hours))
        else:
            assert pd.isna(g.mean_hours_to_first_comment)


def test_outbound_link_hosts_built_tables(spark, tmp_path):
    # Made-up pages, captures and tracked pages for the test.
    site, other = "https://www.site.example/", "https://elsewhere.example/"
    first = (
        '<html><body><a href="https://Other.example/x">x</a><a href="https://other.example/y">y</a>'
        '<a href="#top">top</a><a href="/relative">rel</a><a href="">none</a>'
        '<aside><a href="https://pruned.example/">p</a></aside>'
        '<a href="https://www.site.example/about">about</a></body></html>'
    )
    second = '<html><body><p>text <a href="http://user@other.example:8080/z">z</a></p></body></html>'
    untracked = '<html><body><a href="https://other.example/">o</a></body></html>'
    a1, a2, a3 = (f"https://archive.example/web/{ts}/{u}" for ts, u in
                  (("20210101000000", site), ("20220101000000", site), ("20210101000000", other)))
    pd.DataFrame({"archive_url": [a1, a2, a3], "status": [200, 200, 200], "html": [first, second, untracked],
                  "fetched_at": [1, 1, 1]}).to_parquet(tmp_path / "fetches.parquet")
    pd.DataFrame({"url": [site, site, site, other], "timestamp": ["20210101000000", "20210101000000", "20220101000000", "20210101000000"],
                  "statuscode": ["200"] * 4, "archive_url": [a1, a1, a2, a3], "mimetype": ["text/html"] * 4,
                  "digest": ["d"] * 4, "length": [1, 1, 1, 1]}).to_parquet(tmp_path / "captures.parquet")
    pd.DataFrame({"url": [site], "site": ["https://www.site.example"], "path": ["/"], "added_at": [1]}).to_parquet(
        tmp_path / "tracked_pages.parquet"
    )
    got = {(r.url, r.host): (r.captures, r.first_seen, r.last_seen, r.internal)
           for r in pages_html.outbound_link_hosts(spark, str(tmp_path)).collect()}
    assert got == {
        (site, "other.example"): (2, "20210101000000", "20220101000000", False),
        (site, "site.example"): (1, "20210101000000", "20210101000000", True),
    }


def test_outbound_link_hosts(spark, folder):
    from driftlens.operators import pages as P

    got = pages_html.outbound_link_hosts(spark, folder).toPandas().set_index(["url", "host"])
    parsed = P.parse_pages(pages_html.fetched_pages(spark, folder)).select(
        "archive_url", F.col("page.elements").alias("e")
    ).toPandas()
    hosts = {}
    for r in parsed.itertuples():
        for e in r.e:
            if e["tag"] == "a" and not e["pruned"] and isinstance(e["href"], str):
                m = HOST.match(e["href"])
                h = re.sub(r"^www\.", "", m.group(1).lower()) if m else ""
                if h:
                    hosts.setdefault(r.archive_url, set()).add(h)
    c = pd.read_parquet(os.path.join(folder, "captures.parquet"))
    c = c.groupby("archive_url").agg(url=("url", "min"), timestamp=("timestamp", "min")).reset_index()
    tracked = set(pd.read_parquet(os.path.join(folder, "tracked_pages.parquet")).url)
    exp = {}
    for r in c.itertuples():
        if r.url not in tracked:
            continue
        for h in hosts.get(r.archive_url, ()):
            exp.setdefault((r.url, h), []).append(r.timestamp)
    assert len(got) == len(exp)
    for (url, h), ts in exp.items():
        g = got.loc[(url, h)]
        assert (g.captures, g.first_seen, g.last_seen) == (len(ts), min(ts), max(ts))


def test_digest_change_rate(spark, folder):
    got = pages.digest_change_rate(spark, folder).toPandas().set_index("url")
    c = pd.read_parquet(os.path.join(folder, "captures.parquet"))
    t = pd.read_parquet(os.path.join(folder, "tracked_pages.parquet"))
    c = c.merge(t[["url"]], on="url")
    ok = c.timestamp.str.fullmatch(r"[0-9]{14}") & c.timestamp.between("20210101000000", "20251231235959")
    ok &= c.statuscode.fillna("200").eq("200") & c.digest.notna()
    c = c[ok].groupby(["url", "timestamp"], as_index=False).digest.min()
    c["t"] = pd.to_datetime(c.timestamp, format="%Y%m%d%H%M%S", errors="coerce")
    c = c[c.t.notna()]
    assert len(got) == c.url.nunique()
    for url, g in c.groupby("url"):
        g = g.sort_values("timestamp")
        changes = int((g.digest != g.digest.shift()).iloc[1:].sum())
        row = got.loc[url]
        assert (row.captures, row.digests, row.changes) == (len(g), g.digest.nunique(), changes)
        assert (row.first_capture, row.last_capture) == (g.timestamp.min(), g.timestamp.max())
        if changes:
            span = (g.t.max() - g.t.min()).total_seconds() / 86400
            assert row.mean_days_between_changes == pytest.approx(span / changes)
        else:
            assert pd.isna(row.mean_days_between_changes)
