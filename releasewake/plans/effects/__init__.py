"""Estimates of release effect sizes and their uncertainty."""
