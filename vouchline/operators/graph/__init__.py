"""Graph algorithms implemented as iterative joins over edge DataFrames (``src``, ``dst``).

Each algorithm runs until convergence and writes every iteration to the shared checkpoint directory.
Shortcutting lets a simple path or cycle of length n converge in about log(n) iterations.
"""
