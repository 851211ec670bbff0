"""The preview pipeline: seven independent indicators, a heat map and final grades."""
