"""The four catalogue queries, their transformation steps, and the report of their results."""
