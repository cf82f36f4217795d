"""Movie search and resolution of user-entered names, titles and genres."""
