"""Brute-force reference implementations that compute the expected results of the corpus operators."""

import hashlib
import re
import string
from collections import defaultdict
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def summarize_spans(matches_by_kind: dict[str, list[re.Match]]) -> dict:
    spans = sorted(
        (m.start(), order, kind, m.end())
        for order, (kind, matches) in enumerate(matches_by_kind.items())
        for m in matches
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = {f"n_{kind}": len(matches) for kind, matches in matches_by_kind.items()}
    return counts | {"base_sha256": hashlib.sha256(serialized.encode()).hexdigest()}


def detect_secrets(text: str) -> dict:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return summarize_spans(
        {
            "assign": [
                m
                for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
                if len(m[2]) >= 6
            ],
            "access": [
                m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
            ],
            "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        }
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def detect_pii(text: str) -> dict:
    ip_candidates = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    return summarize_spans(
        {
            "email": list(
                re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
            ),
            "ip": [m for m in ip_candidates if max(map(int, m[0].split("."))) <= 255],
            "card": [
                m
                for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                if _is_valid_card_number(_extract_digits(m))
            ],
            "phone": [
                m
                for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                if 9 <= len(_extract_digits(m)) <= 15
            ],
        }
    )


def detect_licenses(text: str) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(_ASCII_LOWERCASE_TABLE)
    )
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = [
        (i, name)
        for i in range(len(words))
        for name, p in phrases.items()
        if words[i : i + len(p)] == p
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({name for _, name in matches})),
    }


def classify_url(url: str | None, rules: list[dict]) -> dict:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.translate(_ASCII_LOWERCASE_TABLE), slash + tail
    matching_rules = [
        (
            len(rule["host"] + rule["path"]),
            len(rule["host"]),
            rule["verdict"],
            rule["host"] + rule["path"],
        )
        for rule in rules
        if f".{host}".endswith(f".{rule['host']}") and path.startswith(rule["path"])
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def near_duplicates(texts: dict[int, str | None], shingle_size: int) -> dict[int, dict]:
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    neighbors = defaultdict(list)
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b)):
                neighbors[id_a].append(id_b)
                neighbors[id_b].append(id_a)
    component_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in component_ids.items()
    }


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
