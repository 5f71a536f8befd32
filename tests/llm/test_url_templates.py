"""Learned URL templates against a tree built page by page, on made-up urls."""

from __future__ import annotations

import collections
import random

from vitrine.llm import url_templates as ut

RULES = (ut.UrlRule("allow", "shop.test", "/a/"), ut.UrlRule("block", "shop.test", "/b/"), ut.UrlRule("block", "shop.test", "/c/x/"),
         ut.UrlRule("allow", "news.test", "/a/x/"), ut.UrlRule("block", "news.test", "/a/y/"), ut.UrlRule("block", "news.test", "/d/"))


def _rule(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host + r.path), len(r.host))).verdict if fits else None


def _expected(urls):
    """The verdict of every (host, path)."""
    segments = [(host, k, s) for host, path in urls for k, s in enumerate(path.split("/"))]

    def common(keys):
        counts, level = collections.Counter(keys), collections.Counter(k[:-1] for k in keys)
        return {k for k, n in counts.items() if n >= ut.COMMON_PAGES and n >= ut.COMMON_SHARE * level[k[:-1]]}

    here, anywhere = common(segments), common([s[1:] for s in segments])
    template = {(h, p): tuple(s if (h, k, s) in here or (k, s) in anywhere or not s else "*" for k, s in enumerate(p.split("/"))) for h, p in urls}
    judged, bad = collections.Counter(), collections.Counter()
    for h, p in urls:
        judged[h, template[h, p]] += _rule(h, p) is not None
        bad[h, template[h, p]] += _rule(h, p) == "block"
    branch = {key: key for key in judged if judged[key]}
    total = lambda count, node: sum(count[k] for k, b in branch.items() if b == node)
    for place in reversed(range(1, max(len(t) for _, t in judged))):
        if sum(n for (_, t), n in judged.items() if len(t) > place) < ut.COMMON_PAGES:
            continue
        siblings = collections.defaultdict(set)
        for host, parts in branch.values():
            if len(parts) > place:
                siblings[host, (*parts[:place], "*", *parts[place + 1:])].add((host, parts))
        moves = {}
        for opened, nodes in siblings.items():
            share = sum(total(bad, n) for n in nodes) / sum(total(judged, n) for n in nodes)
            for n in nodes:
                size = total(judged, n)
                if abs(total(bad, n) / size - share) <= ut.ALIKE_ERRORS * (share * (1 - share) / size) ** 0.5:
                    moves[n] = opened
        branch = {k: moves.get(b, b) for k, b in branch.items()}
    overall, out = sum(bad.values()) / sum(judged.values()), {}
    for h, p in urls:
        key = h, template[h, p]
        same = [k for k in judged if k[1] == key[1]]
        prior = (sum(bad[k] for k in same) + ut.PRIOR_PAGES * overall) / (sum(judged[k] for k in same) + ut.PRIOR_PAGES)
        n, n_bad = (total(c, branch[key]) if key in branch else 0 for c in (judged, bad))
        share = (n_bad + ut.PRIOR_PAGES * prior) / (n + ut.PRIOR_PAGES)
        out[h, p] = _rule(h, p) or ("block" if share >= ut.BLOCKED_SHARE else "allow")
    return out


def test_verdicts_equal_those_of_a_tree_built_page_by_page(spark):
    rng = random.Random(12)
    urls = []
    for _ in range(900):
        host = rng.choice(["shop.test", "m.shop.test", "news.test", "other.test"])
        path = "".join("/" + rng.choice([*"abcd", "x", "y", str(rng.randrange(400))]) for _ in range(rng.randrange(5)))
        urls.append((host, path + rng.choice(["", "/", "/index"])))
    urls += [("shop.test", "/a" * 300), ("other.test", "/" * 500)]
    pages = spark.createDataFrame([(k, f"http://{h}{p}?q") for k, (h, p) in enumerate(urls)], "page_id bigint, url string")
    found, expected = {(r.host, r.path): r.verdict for r in ut.judge_urls(pages, RULES).collect()}, _expected(urls)
    assert found == expected
    assert {v for (h, p), v in expected.items() if _rule(h, p) is None} == {"allow", "block"}
