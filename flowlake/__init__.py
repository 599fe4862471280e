"""flowlake: Spark jobs for bilateral migration and remittance flows.

Sheets of origin-by-destination matrices go in; exact long facts, a shared
area dimension, a corridor table and ranking reports come out. See the
package README for the rules each step follows.
"""

__version__ = "0.1.0"
