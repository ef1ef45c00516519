"""Plain-Python statements of the text rules, used to check the Spark expressions row by row."""

from __future__ import annotations

import re
import unicodedata

D = "[0-9]"
S = r"[ \t\n\r\f\v]"
RULES = [
    (rf"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z|]{{2,}}\b", "[EMAIL]"),
    (rf"\b{D}{{4}}(?:{S}|-)?{D}{{4}}(?:{S}|-)?{D}{{4}}(?:{S}|-)?{D}{{4}}\b", "[CARD]"),
    (rf"\b{D}{{2}}\.?{D}{{3}}\.?{D}{{3}}/?{D}{{4}}-?{D}{{2}}\b", "[CNPJ]"),
    (rf"\b{D}{{3}}\.?{D}{{3}}\.?{D}{{3}}-?{D}{{2}}\b", "[CPF]"),
    (rf"(\+55{S}?)?(\(?{D}{{2}}\)?{S}?)?{D}{{4,5}}(?:[-.]|{S})?{D}{{4}}", "[PHONE]"),
]


def redact(text):
    if text is None:
        return ""
    before = None
    while before != text:
        before = text
        for pattern, token in RULES:
            text = re.sub(pattern, token, text)
    return text


def clean(text):
    text = redact(text)
    text = unicodedata.normalize("NFKD", text)
    text = "".join(c for c in text if unicodedata.category(c) != "Mn")
    text = re.sub(r"https?://[A-Za-z0-9$-_@.&+!*\\(),]+", "[URL]", text)
    text = re.sub(r"[^\w\s.,!?;:()\[\]{}-]", " ", text)
    text = re.sub(r"\s+", " ", text)
    return text.strip()


def rating_score(r):
    if r is None:
        return None
    t = r.lower()
    if "dissatisfied" in t:
        return 1.0
    if "good" in t or "satisfied" in t:
        return 5.0
    if "bad" in t:
        return 1.0
    if t in ("1", "2", "3", "4", "5"):
        return float(t)
    if re.fullmatch("[0-9]+", t):
        return None
    if "excellent" in t or "great" in t:
        return 5.0
    if "poor" in t or "terrible" in t:
        return 1.0
    return None


def nps_category(r):
    if r is None:
        return None
    t = r.lower()
    if re.fullmatch("[0-9]+", t):
        n = int(t)
    elif "dissatisfied" in t:
        n = 1
    elif any(w in t for w in ("good", "satisfied", "excellent", "great")):
        n = 5
    elif any(w in t for w in ("bad", "poor", "terrible")):
        n = 1
    else:
        return None
    return "promoter" if n >= 4 else "detractor" if n <= 2 else "passive"
