"""Reports on movies, actors, genres and the co-star network.

Unless documented otherwise, aggregates ignore nulls and include zeros, and a movie is counted once in
each of its genres.
"""
