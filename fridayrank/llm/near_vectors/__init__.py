"""Near-duplicate detection for embeddings using sorted random projection passes.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002). ``passes``
sorts the vectors by random sign hashes and compares the neighbours that ``sketches`` can't prune,
``crowds`` counts links in clusters too dense for the comparison window, and ``dedup`` combines
both results into connected components.
"""

from fridayrank.llm.near_vectors.dedup import near_duplicate_vectors
from fridayrank.llm.near_vectors.passes import Projections

__all__ = ["Projections", "near_duplicate_vectors"]
