"""ringdex: a Spark-native index of chemical structures.

Reads structures (SMILES text or V2000 molfiles) from a sample registry, a
compound catalogue or lists of sample IDs; shreds them into atom and bond
rows; standardizes them; computes layered identity keys; enumerates ring
scaffold fragments; and exports or loads the result with provenance. Every
step is a DataFrame job, so the work is partitioned and shuffled by Spark and
a bad record yields a report row instead of a failed run.
"""

__version__ = "0.1.0"
