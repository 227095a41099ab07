"""Jobs that take paths, write their results and return them as a DataFrame.

Each job checks that its inputs exist before writing, and fails rather than overwrite an output.
"""
