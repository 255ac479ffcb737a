"""Graph analysis of comment reply trees and author reply networks."""
