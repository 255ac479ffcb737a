"""Audience analysis: newcomers, regular participants and audience overlap between communities."""
