"""Keyword rules that type a message name or subject.

A keyword matches when it occurs anywhere in the text, inside words too,
ignoring case; ``_`` in a keyword matches any one character.  Promotional
keywords are tested first, so a text matching both lists is promotional.
Keywords that contain a shorter keyword of the same list are omitted, since
the shorter one already matches wherever they would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROMOTIONAL = "Promotional"
TRIGGER = "Trigger"

# Promotional keywords shared by the SMS and email rule sets.
PROMOTIONAL_COMMON = (
    "at-risk audience expansion", "beauty replenishment", "best sellers", "birthday",
    "black friday", "bonus points", "buy more save more", "buy now", "clearance",
    "coupon", "cyber monday", "deal", "discount", "doorbuster", "early access",
    "exclusive", "free", "friends and family", "gift with purchase", "kick", "launch",
    "limited edition", "limited quantities", "limited time", "low inventory",
    "loyalty rewards", "my favorites", "new", "next best category", "offer",
    "pre-order", "price decrease", "promo", "purchase anniversary", "sale", "special",
    "two-for-one", "vip", "weekly picks",
)

# Promotional keywords of the SMS rule set only.
PROMOTIONAL_SMS_ONLY = ("post purchase repeat buyer", "post purchase 1x buyer")

# Promotional keywords of the email rule set only ('_' matches any character).
PROMOTIONAL_EMAIL_ONLY = (
    "post purchase repeat buyer t1_a - 72h", "post purchase repeat buyer t2_a - 72h",
    "post purchase repeat buyer t1_b - 24h", "post purchase repeat buyer t2_b - 24h",
    "post purchase 1x buyer t1_a - 72h", "post purchase 1x buyer t2_a - 72h",
    "post purchase 1x buyer t1_b - 24h", "post purchase 1x buyer t2_b - 24h",
)

# Trigger keywords shared by both rule sets.
TRIGGER_COMMON = (
    "abandoned cart", "abandonment", "churn prevention", "delivery confirmation",
    "engagement", "feedback", "first purchase", "follow-up", "inactivity",
    "last chance", "lost customer", "missed opportunity", "order confirmation",
    "personalized", "reactivate", "reminder", "renewal", "survey", "thank you",
    "trial expiration", "welcome", "win-back",
)

RULE_SETS: dict[str, dict[str, tuple[str, ...]]] = {
    "sms": {
        PROMOTIONAL: PROMOTIONAL_COMMON + PROMOTIONAL_SMS_ONLY,
        TRIGGER: TRIGGER_COMMON,
    },
    "email": {
        PROMOTIONAL: PROMOTIONAL_COMMON + PROMOTIONAL_EMAIL_ONLY,
        TRIGGER: TRIGGER_COMMON,
    },
}


def _keyword_test(lowered: Column, kw: str) -> Column:
    """Substring test for one keyword; a wildcard keyword is guarded by a cheap
    substring test on its longest literal piece, so its LIKE runs only on the
    few texts that can match."""
    if "_" not in kw:
        return lowered.contains(kw)
    guard = max(kw.split("_"), key=len)
    return lowered.contains(guard) & lowered.like(f"%{kw}%")


def _matches_any(lowered: Column, keywords: tuple[str, ...]) -> Column:
    tests = [_keyword_test(lowered, kw) for kw in keywords]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def _typed(lowered: Column, rules: dict[str, tuple[str, ...]]) -> Column:
    return (
        F.when(_matches_any(lowered, rules[PROMOTIONAL]), F.lit(PROMOTIONAL))
        .when(_matches_any(lowered, rules[TRIGGER]), F.lit(TRIGGER))
        .otherwise(F.lit(None).cast("string"))
    )


def message_type(text: Column | str, rule_set: str) -> Column:
    """'Promotional', 'Trigger' or NULL for a text under a rule set.

    The text is lower-cased once and bound to a lambda variable, and every
    keyword is a plain substring test on it (wildcard keywords add a guarded
    LIKE).  Binding matters when the type is used in a filter: Spark pushes
    the filter below the projection that computes the type, and without the
    binding each keyword test would lower-case the text again.
    """
    rules = RULE_SETS[rule_set]
    c = F.col(text) if isinstance(text, str) else text
    return F.element_at(F.transform(F.array(F.lower(c)), lambda lowered: _typed(lowered, rules)), 1)
