"""Cleaning texts line by line, and rejecting those that lose too much.

Each line is judged first: navigation (links or short menu entries side by side),
little more than boilerplate phrases, symbols in place of words, and short lines that do not end
like a sentence. Failing lines are removed. A document is kept if enough of its
text is left and if it passes the plain rules on length and repetition.

Everything is an expression on the text column: no row leaves its task, and no
Python runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Phrases of page furniture, compared in lower case: English, German, Spanish, French,
#: Italian, Portuguese, Chinese.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "enable javascript", "log in to", "privacy policy", "share this",
    "sign up", "skip to content", "subscribe to", "terms of service", "terms of use",
    "alle rechte vorbehalten", "cookie-richtlinie", "datenschutzerklärung", "javascript aktivieren", "jetzt anmelden",
    "newsletter abonnieren", "nutzungsbedingungen", "zum inhalt springen",
    "activar javascript", "aviso legal", "condiciones de uso", "iniciar sesión", "ir al contenido",
    "política de cookies", "política de privacidad", "suscríbete a", "todos los derechos reservados",
    "activer javascript", "aller au contenu", "conditions d'utilisation", "mentions légales",
    "politique de confidentialité", "s'abonner à", "se connecter", "tous droits réservés",
    "condizioni d'uso", "informativa sulla privacy", "tutti i diritti riservati", "vai al contenuto",
    "ir para o conteúdo", "política de privacidade", "termos de uso", "todos os direitos reservados",
    "使用条款", "版权所有", "隐私政策",
)
#: Marks that end a sentence or lead on to the next line, in any script, and those that may close it.
SENTENCE_END = ".!?…:;。！？：；｡।॥؟۔։።" + "\"”’»)」』）】"
#: Scripts that put no space between words; this many of their letters in a row are no mere label.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{12}"
#: A line is boilerplate if such phrases make up this share of its characters.
LEAST_BOILERPLATE = 0.25
#: Menu entries have up to so many words on average.
ENTRY_WORDS = 5
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Share of the words that must be left after the removal of lines.
LEAST_LEFT = 0.5


def spare_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer if the rows have a column of that name."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text."""

    def positions(windows: Column) -> Column:
        found = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at"))))
        repeated = let(
            found,
            lambda s: F.filter(
                s,
                lambda x, i: (F.coalesce(F.get(s, i - 1)["window"] == x["window"], F.lit(False)))
                | (F.coalesce(F.get(s, i + 1)["window"] == x["window"], F.lit(False))),
            ),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(*[x["at"] + k for k in range(3)])))))

    windows = let(
        words,
        lambda w: F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
    )
    return let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(positions(h))
    )


def _is_menu(line: Column) -> Column:
    """Whether a line is short entries with marks between them; guillemets in pairs are quotations."""

    def short_entries(marks: str) -> Column:
        entries = F.regexp_count(line, F.lit(f"[{marks}]")) + 1
        return line.rlike(f"[{marks}].*[{marks}]") & (
            F.regexp_count(line, F.lit(rf"[^\x20\x09-\x0D{marks}]+")) <= ENTRY_WORDS * entries
        )

    return F.when(line.rlike("[«‹]"), short_entries("|•")).otherwise(short_entries("|•»›"))


def _line_fails(line: Column) -> Column:
    """Whether a line with words is page furniture rather than text."""
    low = F.lower(line)
    last = F.substring(F.rtrim(line, F.lit(" \t\r\f\v")), -1, 1)
    phrases = rf"(?<![a-zß-ÿ])(?:{'|'.join(BOILERPLATE)})"
    return (
        _is_menu(line)
        | (low.rlike(phrases) & (F.length(F.regexp_replace(low, phrases, "")) <= (1 - LEAST_BOILERPLATE) * F.length(low)))
        | line.rlike(r"^[^\p{L}]*$")
        | (~F.contains(F.lit(SENTENCE_END), last) & ~line.rlike(rf"(?:{WORD}\s+){{3}}{WORD}|{UNSPACED}"))
    )


def judge_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with measures of each text, its clean form and a verdict.

    New columns (columns of these names are replaced): ``n_words``;
    ``word_chars``, characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with words that equal an earlier line;
    ``n_repeat_words``, words in repeated 3-word windows; ``base_failed``, for
    fewer than 50 words or more than half of them repeated; ``clean_text``,
    without the failing lines; ``kept``.

    Null text counts as empty; it has no words and is not kept. Rows are judged
    one by one, so repeated rows get equal verdicts.
    """
    names = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept",
    ]
    docs = docs.drop(*names)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    of_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.split(whole, "\n")
    of_lines = let(
        F.filter(lines, lambda line: line.rlike(WORD)),
        lambda full: F.struct(
            (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(full, lambda line: ~_line_fails(line)), "\n").alias("clean_text"),
        ),
    )
    symbols = F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))
    w, by_line = spare_name(docs, "_words"), spare_name(docs, "_lines")
    measured = docs.withColumns({w: of_words, by_line: of_lines, "n_symbols": symbols.cast("long")})
    failed = (F.col(f"{w}.n_words") < LEAST_WORDS) | (F.col(f"{w}.n_repeat_words") > MOST_REPEATED * F.col(f"{w}.n_words"))
    left = F.length(F.regexp_replace(f"{by_line}.clean_text", r"[\x20\x09-\x0D]+", ""))
    return measured.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        f"{w}.n_words",
        f"{w}.word_chars",
        "n_symbols",
        f"{by_line}.n_dup_lines",
        f"{w}.n_repeat_words",
        failed.alias("base_failed"),
        f"{by_line}.clean_text",
        (~failed & (left >= LEAST_LEFT * F.col(f"{w}.word_chars"))).alias("kept"),
    )
