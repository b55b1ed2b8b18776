"""Rule dictionaries and thresholds the detection signals consult.

The brand dictionary and the lexicons are small reference tables. They are
read once per job and embedded in the plan as literals, which lets every
rule run as a native, short-circuiting expression next to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

@dataclass(frozen=True)
class Rules:
    """Ordered dictionaries and thresholds of the detection rules.

    ``brand_domains`` is the ordered list of ``(ord, brand, domain)``; order
    decides first matches. Lexicons keep their ``term_id`` order.
    """

    brand_domains: tuple = ()
    hard_terms: tuple = ()
    soft_terms: tuple = ()
    authority_terms: tuple = ()
    min_local_length: int = 20
    min_local_digits: int = 8
    max_lookalike_distance: int = 2
    min_brand_domain_length: int = 6

    @property
    def brands(self):
        """``(brand, [domains])`` ordered by each brand's smallest ord."""
        order = []
        owned = {}
        for _, brand, domain in self.brand_domains:
            if brand not in owned:
                owned[brand] = []
                order.append(brand)
            owned[brand].append(domain)
        return [(brand, owned[brand]) for brand in order]

    @property
    def domains(self):
        """Brand domains in ord order."""
        return [domain for _, _, domain in self.brand_domains]


def load_rules(brand_domains: DataFrame, lexicon_terms: DataFrame, **thresholds) -> Rules:
    """Read the brand dictionary and the lexicons into a :class:`Rules`."""
    brands = brand_domains.select("ord", "brand", "domain").dropna().collect()
    brand_rows = tuple(sorted((int(r["ord"]), r["brand"], r["domain"]) for r in brands))
    terms = lexicon_terms.select("term_id", "lexicon", "term").dropna(subset=["lexicon", "term"]).collect()
    by_lexicon = {"hard": [], "soft": [], "authority": []}
    for r in sorted(terms, key=lambda r: r["term_id"]):
        if r["lexicon"] in by_lexicon:
            by_lexicon[r["lexicon"]].append(r["term"])
    return Rules(
        brand_domains=brand_rows,
        hard_terms=tuple(by_lexicon["hard"]),
        soft_terms=tuple(by_lexicon["soft"]),
        authority_terms=tuple(by_lexicon["authority"]),
        **thresholds,
    )
