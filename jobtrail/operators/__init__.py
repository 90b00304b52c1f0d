"""Workforce operators over the nested profiles and the flat jobs derived from them."""
