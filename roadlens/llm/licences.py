"""Finding documents that are the full text of a known licence."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import read_corpus, text_or_empty

# Spellings that licence matching treats as equal: the first becomes the second.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil": "fulfill",
    "initialise": "initialize",
    "judgement": "judgment",
    "licence": "license",
    "merchantibility": "merchantability",
    "modelled": "modeled",
    "noninfringement": "non infringement",
    "organisation": "organization",
    "per cent": "percent",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
}
# Words that follow "copyright" in running text, where a wrapped line can begin with it. Others name a holder.
RUNNING_WORDS = (
    "and|are|disclaimers?|doctrines?|for|holders?|if|in|interests?|is|laws?|licen[sc]es?|notices?|of|on|or|owners?|ownership|permissions?|"
    "protection|resulting|statements?|the\\s+(?:software|library|program)|to|treat(?:y|ies)"
)
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright|\(c\)|©)(?:[ \t]*(?:\(c\)|©|<|\[|\{|\d)|[ \t]+by\b)|©[ \t]*\p{L}"
    rf"|copyright:?[ \t]+(?!(?:{RUNNING_WORDS})\b)\p{{L}})[^\n]*"
    # The rest of its paragraph names further holders, unless terms follow there.
    r"(?:(?:\n(?![^\n]*\b(?:permission|permitted|redistribution|licensed|this)\b)[^\n]*[\p{L}\p{N}][^\n]*){1,5}+(?=\n[^\p{L}\p{N}\n]*(?:\n|\z)|\z))?"
)
# A licence's name as the first line, with its version and address, before an empty or a copyright line.
TITLE = (
    r"^[^\p{L}\p{N}]*+[^\n]{0,80}\blicen[sc]e\b[^\n]{0,60}(?:\n[^\p{L}\p{N}]*version \d[^\n]{0,40})?"
    r"(?:\n[^\p{L}\p{N}]*https?://\S+[^\p{L}\p{N}\n]*)?(?=\n[^\p{L}\p{N}\n]*(?:\n|copyright|\(c\)|©))"
)
# Postal addresses of the Free Software Foundation, which moved while its licences stayed the same.
FOUNDATION_ADDRESS = (
    " (?:675 mass(?:achusetts)? ave(?:nue)? cambridge ma 02139|59 temple place (?:suite 330 )?boston ma 02111 1307"
    "|51 franklin st(?:reet)? (?:(?:fifth|5th) floor )?boston ma 02110 1301)(?: usa)? "
)
# What follows the terms is advice on using the licence, which copies often leave out.
AFTER_TERMS = r"(?s)(END OF TERMS AND CONDITIONS|\n\s*ADDENDUM: How to use this License).*"
RIGHTS_LINE = r"(?m)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"


def canonical_text(text: Column) -> Column:
    """Lower-case words joined by single spaces, without title and copyright lines, in one spelling."""
    text = F.regexp_replace(F.lower(text), TITLE, "")
    text = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, " "), RIGHTS_LINE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    words = F.replace(words, F.lit(" https "), F.lit(" http "))
    usual_words = F.regexp_replace(words, FOUNDATION_ADDRESS, " ")
    for spelling, usual in EQUIVALENT_WORDS.items():
        usual_words = F.regexp_replace(usual_words, f" {spelling}(s?) ", f" {usual}$1 ")
    # Most texts hold none of the variants and need one scan instead of one per variant.
    variants = f" (?:{'|'.join(EQUIVALENT_WORDS)})s? |{FOUNDATION_ADDRESS}"
    return F.trim(F.when(words.rlike(variants), usual_words).otherwise(words))


def known_licences(spark: SparkSession) -> DataFrame:
    """The bundled licence texts: licence (SPDX identifier), text."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("roadlens.llm").joinpath("licence_texts").iterdir()]
    return spark.createDataFrame(sorted(texts), "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Per document: doc_id, licence (null if the text is none of ``licences``), canonical_sha256.

    Entire texts are compared by the digest of their canonical form, so case, punctuation,
    line breaks, copyright lines and usual variants in spelling do not matter, nor does a licence name on
    its own first line or advice after the end of the terms. A text without words, null included, is no licence.
    Licences with one canonical text share a row: the first name by code point is returned.
    """
    shorter = [F.regexp_replace("text", AFTER_TERMS, kept) for kept in ("$1", "")]
    variants = licences.select("licence", F.explode(F.array("text", *shorter)).alias("text"))
    digests = (
        variants.select("licence", canonical_text(F.col("text")).alias("words"))
        .where("words != ''")
        .groupBy(F.sha2("words", 256).alias("known_sha256"))
        .agg(F.min("licence").alias("licence"))
    )
    found = docs.select("doc_id", F.sha2(canonical_text(text_or_empty()), 256).alias("canonical_sha256"))
    return found.join(digests, F.col("canonical_sha256") == F.col("known_sha256"), "left").select("doc_id", "licence", "canonical_sha256")


def scan_document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts among all ``documents``."""
    return scan_licences(read_corpus(spark, root, "documents"), known_licences(spark))
