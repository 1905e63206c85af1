"""Detect license notices using conditional compression.

Text that contains a license's wording compresses much better with that wording as a Zstandard
raw-content dictionary. ``scan`` compresses each block around legal keywords with each of the
``templates`` and ranks them by bytes saved. Compression can't detect that a single word reverses a
license's meaning, so ``wording`` diffs the top-ranked template against the text, and ``terms``
evaluates the differences. The next template is tried only if the top-ranked one is rejected.
"""

from fridayrank.llm.licenses.scan import LicenseScanner, scan_licenses

__all__ = ["LicenseScanner", "scan_licenses"]
