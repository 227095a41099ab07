"""Models trained on ratings and reviews.

Most are fitted using only joins and sums. Sums are partially aggregated before the shuffle, so the
ratings of a hot movie or user never end up in a single task. A fitted model is a few tables.
"""
