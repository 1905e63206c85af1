"""An exact Jaccard self-join on word shingles that uses set relations to avoid redundant work.

It follows Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity
join" (2017). ``prefixes`` orders the shingles by their ``frequencies`` and groups highly similar
sets into families. ``index`` finds candidate family pairs using block skipping on inverted
lists, and ``answers`` derives each set's overlaps from those of a similar set. ``anchors``
and ``cores`` resolve most pairs in a large family from one overlap per set. ``candidates``,
``cells`` and ``join`` contain the Spark jobs that run these steps.
"""

from fridayrank.llm.jaccard.join import Sizing, drop_near_duplicates, jaccard_join
from fridayrank.llm.jaccard.prefixes import Similarity

__all__ = ["Similarity", "Sizing", "drop_near_duplicates", "jaccard_join"]
