"""Graph analyses of trip flows between zones."""
