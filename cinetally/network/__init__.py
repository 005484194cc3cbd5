"""The collaboration network: two people are linked if they share a crew on any title.

A crew of n people implies n * (n - 1) / 2 edges, and crews can have hundreds of members. The jobs
therefore operate on crew memberships and never materialize the edges of a large crew.
"""
