"""URL filtering by domain rules and a weighted vocabulary."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlake.llm.common import map_columns

#: Domain rules: verdict by host and path prefix, written host first.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Terms by topic. One whole strict term rejects a URL.
STRICT_TOPICS = {
    "gambling": "baccarat blackjack bookmaker bookmakers casino casinos gambling roulette sportsbook sportsbooks",
    "adult": "blowjob bdsm camgirl camgirls camsex creampie cumshot escort escorts gangbang hentai milf milfs nsfw porn porno pornos pornstar pornstars sexcam sexcams striptease xxx",
    "medicine": "cialis kamagra levitra phentermine viagra",
    "piracy": "keygen keygens warez",
    "junk": "spam spammer spammers",
}
#: Each says little alone; several distinct ones reject.
SOFT_TOPICS = {
    "gambling": "bet bets betting bingo bonus jackpot jackpots lottery lotto poker slots wager win",
    "adult": "adult adults babes cams dating erotic erotica fetish hookup hookups naked nude nudes sex sexy webcam webcams x",
    "medicine": "cheap pharmacy pills tramadol xanax",
    "piracy": "crack cracked nulled serials torrent torrents",
    "money": "loans payday",
    "junk": "ads adserver adware backlinks clicks farm free giveaway popup popups replica track",
}
STRICT = tuple(sorted(" ".join(STRICT_TOPICS.values()).split()))
SOFT = tuple(sorted(" ".join(SOFT_TOPICS.values()).split()))


def url_host(url: str) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain holds ``host`` and whose path begins ``path``; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        under = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(under & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


@lru_cache(maxsize=2)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for weight, terms in ((1, soft), (0, strict)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def vocabulary_rejects(text: str, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, soft_hits: int = 2) -> bool:
    """Whether lower-case ``text`` has a strict term or ``soft_hits`` distinct soft terms.

    A term counts only as a whole: no letter or digit may touch it.
    """
    seen = set()
    for end, (term, weight) in _automaton(strict, soft).iter(text):
        begin = end + 1 - len(term)
        if text[begin - 1 : begin].isalnum() or text[end + 1 : end + 2].isalnum():
            continue
        if not weight:
            return True
        seen.add(term)
    return len(seen) >= soft_hits


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    The longest fitting rule decides; without one, the vocabulary of lower-case ``strict`` and
    ``soft`` terms judges host and path (see ``vocabulary_rejects``). Null
    URLs and those without ``://`` have an empty host and path and are allowed. Repeated rows
    are judged each; other columns are ignored.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))

    def start():
        def work(ids, hosts, paths, found):
            verdicts = [rules[r] if r else "block" if vocabulary_rejects(f"{h}{p}".lower(), strict, soft) else "allow" for h, p, r in zip(hosts, paths, found)]
            return {"page_id": ids, "host": hosts, "path": paths, "rule": found, "verdict": verdicts}

        return work

    return map_columns(ruled, "page_id long, host string, path string, rule string, verdict string", start)
