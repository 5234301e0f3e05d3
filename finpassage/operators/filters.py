"""Keyword filtering of Q&A rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default finance keywords of the Q&A curation, in their original order (77 entries,
# "capital market" twice), grouped as investment, banking, stocks, crypto, markets, other.
DEFAULT_KEYWORDS = (
    "investment", "investor", "long-term investment", "short-term investment",
    "portfolio", "diversification", "return on investment", "ROI", "investment risk",
    "investment strategy", "capital market", "venture capital", "bonds", "stocks",
    "investment fund", "investment manager",
    "bank", "banking", "savings", "savings account", "loans", "credit",
    "interest", "interest rate", "customer", "deposit", "time deposit", "credit card",
    "banking services", "digital bank",
    "stock market", "stock index", "stock exchange", "stock price", "stock trading",
    "stock analysis", "dividend", "market capitalization", "issuer", "stock investor",
    "crypto", "cryptocurrency", "Bitcoin", "Ethereum", "blockchain", "token", "digital asset",
    "cryptocurrency exchange", "cryptocurrency trading", "cryptocurrency mining", "crypto wallet", "DeFi",
    "financial market", "capital market", "foreign exchange market", "forex", "derivatives market",
    "commodity market", "bond market", "market liquidity", "market volatility", "market trend",
    "market sentiment",
    "insurance", "life insurance", "health insurance", "asset management", "risk management",
    "hedge fund", "pension fund", "emergency fund", "financial planning", "financial consultant",
    "tax", "income tax", "taxation", "retirement planning",
)


def _quote(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def keyword_pattern(keywords, whole_word: bool = False) -> str:
    """Case-insensitive (Unicode) alternation of literal keywords, longest first."""
    distinct = sorted(set(k for k in keywords if k), key=lambda k: (-len(k), k))
    body = "|".join(_quote(k) for k in distinct)
    if whole_word:
        body = r"(?<![\p{L}\p{N}])(?:" + body + r")(?![\p{L}\p{N}])"
    return "(?iu)(?:" + body + ")"


def contains_keyword(c, keywords, whole_word: bool = False) -> Column:
    """True when the text contains any keyword (substring by default); null text is false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(keyword_pattern(keywords, whole_word)), F.lit(False))


def keyword_filter(records: DataFrame, keywords=DEFAULT_KEYWORDS, whole_word: bool = False,
                   fields=("input", "output")) -> DataFrame:
    """Rows whose question or answer contains any keyword, ignoring case."""
    keywords = list(keywords)
    if not keywords:
        return records.limit(0)
    cond = F.lit(False)
    for f in fields:
        cond = cond | contains_keyword(f, keywords, whole_word)
    return records.where(cond)
