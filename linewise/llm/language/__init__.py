"""Language identification by cross-parsing against suffix automata of labelled text."""
