"""Small deterministic text models used by the note-enrichment jobs.

Each model is a plain object with one method, built once per Python worker
and applied to Arrow batches. They stand in for pretrained transformer
pipelines: a caller can pass any object with the same methods.
"""

from __future__ import annotations

import math
import re

_WORD = re.compile(r"[A-Za-z][A-Za-z'-]*")
_SENT = re.compile(r"(?<=[.!?])\s+")
_STOP = frozenset(
    "a an and are as at be by for from has have in is it of on or that the their there this to was were with".split()
)


def _stem(word: str) -> str:
    return word.lower()[:5]


def words(text: str) -> list[str]:
    return _WORD.findall(text or "")


class LexiconZeroShot:
    """Scores candidate labels by how many of their word stems the text uses."""

    def scores(self, text: str, labels: list[str]) -> list[float]:
        stems = {_stem(w) for w in words(text)}
        raw = []
        for label in labels:
            ws = [w for w in words(label) if w.lower() not in _STOP] or words(label)
            hits = sum(1 for w in ws if _stem(w) in stems)
            raw.append((hits + 0.1) / (len(ws) + 0.1))
        return raw

    def classify(self, text: str, labels: list[str]) -> tuple[str, float]:
        """Single-label choice; scores are a softmax over the candidates."""
        raw = self.scores(text, labels)
        exps = [math.exp(4.0 * r) for r in raw]
        total = sum(exps)
        best = max(range(len(labels)), key=lambda i: (exps[i], -i))
        return labels[best], exps[best] / total

    def multi_label(self, text: str, labels: list[str]) -> list[float]:
        """Independent scores in (0, 1) for every label."""
        return [1.0 / (1.0 + math.exp(-6.0 * (r - 0.5))) for r in self.scores(text, labels)]


class FrequencySummarizer:
    """Extractive summary: the sentences with the most frequent content words,
    in their original order, within a word budget."""

    def summarize(self, text: str, min_words: int, max_words: int) -> str:
        sentences = [s.strip() for s in _SENT.split(text or "") if s.strip()]
        if not sentences:
            return ""
        freq: dict[str, int] = {}
        for w in words(text):
            k = w.lower()
            if k not in _STOP:
                freq[k] = freq.get(k, 0) + 1
        scored = []
        for i, s in enumerate(sentences):
            ws = [w.lower() for w in words(s)]
            score = sum(freq.get(w, 0) for w in ws) / (len(ws) or 1)
            scored.append((-score, i))
        chosen, count = [], 0
        for _, i in sorted(scored):
            n = len(words(sentences[i]))
            if count >= min_words and count + n > max_words:
                continue
            chosen.append(i)
            count += n
            if count >= max_words:
                break
        out = " ".join(sentences[i] for i in sorted(chosen))
        toks = out.split()
        return " ".join(toks[:max_words]) if len(toks) > max_words else out


class CapitalisedEntities:
    """Entities from capitalised word runs: after a place preposition they are
    locations, otherwise miscellaneous names; numbers are quantities."""

    _RUN = re.compile(r"(?:(?<=\s)|^)((?:[A-Z][\w'-]*)(?:\s+[A-Z][\w'-]*)*)")
    _PLACE = re.compile(r"\b(?:in|at|from|to|near)\s+$", re.IGNORECASE)

    def entities(self, text: str) -> list[tuple[str, str, float]]:
        out = []
        for m in self._RUN.finditer(text or ""):
            start = m.start(1)
            before = text[max(0, start - 8):start]
            sentence_start = start == 0 or re.search(r"[.!?]\s*$", text[:start]) is not None
            if self._PLACE.search(before):
                out.append(("LOC", m.group(1), 0.9))
            elif not sentence_start:
                out.append(("MISC", m.group(1), 0.6))
        for m in re.finditer(r"\b\d[\d,]*\b", text or ""):
            out.append(("QUANTITY", m.group(0), 0.8))
        return out


class EmotionLexicon:
    """The emotion whose cue words occur most; neutral when none does."""

    CUES = {
        "fear": ["fear", "afraid", "panic", "rumour", "rumor", "threat", "attack", "insecurity", "risk"],
        "sadness": ["death", "died", "dead", "burial", "funeral", "loss", "mourning", "grief"],
        "anger": ["resistance", "refused", "angry", "protest", "violence", "hostile"],
        "joy": ["recovered", "discharged", "success", "thanks", "improved", "welcomed"],
        "surprise": ["unexpected", "sudden", "surprising"],
    }

    def classify(self, text: str) -> tuple[str, float]:
        stems = [w.lower() for w in words(text)]
        counts = {k: sum(1 for w in stems for c in cues if w.startswith(c)) for k, cues in self.CUES.items()}
        total = sum(counts.values())
        if total == 0:
            return "neutral", 1.0
        label = max(sorted(counts), key=lambda k: counts[k])
        return label, counts[label] / total
