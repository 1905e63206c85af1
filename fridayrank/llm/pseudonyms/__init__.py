"""Replace personal data with format-preserving pseudonyms, using only Spark SQL expressions.

Each valid value is encoded as a sequence of symbols, each with its own radix: 10 for a digit, 156
for a three-digit IP octet. A keyed Feistel ``network`` permutes the sequence, and the result is
written back in the original format. Card numbers still pass the Luhn check, dates remain valid,
equal values get equal pseudonyms across documents, and distinct values of the same format never
collide. This is pseudonymisation, not anonymisation: it is reversible with the key, and a value
from a small domain may map to itself.

``kinds`` and ``dates`` define the formats, and ``rewriting`` finds and replaces values in text.
"""

from fridayrank.llm.pseudonyms.kinds import KINDS, Kind
from fridayrank.llm.pseudonyms.network import feistel
from fridayrank.llm.pseudonyms.rewriting import pseudonymize, pseudonymized

__all__ = ["KINDS", "Kind", "feistel", "pseudonymize", "pseudonymized"]
